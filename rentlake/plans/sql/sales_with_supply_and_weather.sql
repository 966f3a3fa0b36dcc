-- One row per clean sale and reading of its day, standing for as many rentals as its area has listings.
-- uses: area_sales, gold_neighborhood_stats, silver_weather
SELECT sale_date, season, mean_temperature::DOUBLE AS temperature, avg_rental_price AS price, listing_count
FROM area_sales
JOIN gold_neighborhood_stats ON neighborhood = neighbourhood AND borough_name = neighbourhood_group
JOIN silver_weather ON date = sale_date
