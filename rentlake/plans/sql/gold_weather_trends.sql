-- uses: silver_weather
SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month, season, count(DISTINCT date) AS day_count,
    avg(mean_temperature) AS avg_temperature, max(maximum_temperature) AS highest_temperature,
    min(minimum_temperature) AS lowest_temperature, any_value(usual) AS usual_temperature
FROM (SELECT *, avg(mean_temperature) OVER (PARTITION BY month(date)) AS usual FROM silver_weather)
GROUP BY ALL
