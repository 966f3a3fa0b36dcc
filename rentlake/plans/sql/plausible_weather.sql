-- The clean weather rows, each still with its `raw` row.
-- uses: typed_weather
SELECT DISTINCT raw, location AS date, city1 AS maximum_temperature, city2 AS minimum_temperature,
    city3 AS mean_temperature,
    CASE WHEN month(location) BETWEEN 3 AND 5 THEN 'Spring' WHEN month(location) BETWEEN 6 AND 8 THEN 'Summer'
         WHEN month(location) BETWEEN 9 AND 11 THEN 'Autumn' ELSE 'Winter' END AS season
FROM typed_weather
WHERE location IS NOT NULL AND city1 > 0 AND city1 < 50 AND city2 > -20 AND city2 <= city3 AND city3 <= city1
