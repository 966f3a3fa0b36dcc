-- uses: gold_neighborhood_stats, gold_property_stats
SELECT neighborhood, borough_name, avg_sale_price, avg_rental_price,
    avg_rental_price * 365 * 0.7 / avg_sale_price * 100 AS rental_yield,
    avg_sale_price / (avg_rental_price * 12) AS price_to_rent_ratio,
    (365 - avg_availability) / 365 * 100 AS occupancy_rate, listing_count, sales_count
FROM gold_property_stats
JOIN gold_neighborhood_stats ON neighborhood = neighbourhood AND borough_name = neighbourhood_group
