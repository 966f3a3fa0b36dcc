-- uses: area_sales, gold_neighborhood_stats
SELECT neighbourhood, borough_name, sale_date, building_class_category, sum(listing_count)::BIGINT AS rental_count,
    any_value(avg_rental_price) AS avg_rental_price, avg(sale_price) AS avg_sale_price
FROM area_sales
JOIN gold_neighborhood_stats ON neighborhood = neighbourhood AND borough_name = neighbourhood_group
GROUP BY ALL
