-- uses: silver_property_sales, silver_weather
SELECT borough_name, address, sale_price, sale_date, date AS weather_date, mean_temperature,
    (sale_date - date)::INTEGER AS days_stale
FROM silver_property_sales
ASOF LEFT JOIN (SELECT date, avg(mean_temperature) AS mean_temperature FROM silver_weather GROUP BY date)
    ON sale_date >= date
