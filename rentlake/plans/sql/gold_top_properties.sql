-- uses: scored_sales
SELECT address, neighborhood, borough_name, sale_price, building_class_category, rental_yield, price_to_rent_ratio,
    occupancy_rate, property_score
FROM scored_sales
WHERE rank <= 3
ORDER BY round(property_score, 6) DESC, neighborhood, borough_name, address NULLS FIRST, sale_price,
    building_class_category NULLS FIRST
LIMIT 10
