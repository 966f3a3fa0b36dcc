-- uses: silver_property_sales, silver_weather
WITH days AS (
    SELECT date, (floor(avg(mean_temperature) / 5) * 5)::INTEGER AS band_start FROM silver_weather GROUP BY date
)
SELECT borough_name, band_start, day_count, count(*) AS sales_count, count(*) / day_count AS sales_per_day,
    avg(sale_price) AS avg_sale_price
FROM silver_property_sales
JOIN days ON date = sale_date
JOIN (SELECT band_start, count(*) AS day_count FROM days GROUP BY ALL) USING (band_start)
GROUP BY borough_name, band_start, day_count
