-- uses: gold_neighborhood_stats, gold_property_stats
SELECT 'listings' AS source, neighbourhood_group AS borough_name, neighbourhood, listing_count AS row_count
FROM gold_neighborhood_stats
UNION ALL
SELECT 'property_sales', borough_name, neighborhood, sales_count FROM gold_property_stats
