-- uses: sales_with_supply_and_weather
SELECT season, month(sale_date)::INTEGER AS month,
    sum(price * listing_count) / sum(listing_count) AS avg_rental_price,
    sum(temperature * listing_count) / sum(listing_count) AS avg_temperature,
    sum(listing_count)::BIGINT AS rental_count
FROM sales_with_supply_and_weather
GROUP BY ALL
ORDER BY month
