-- uses: silver_property_sales, silver_weather
WITH days AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS day
    FROM silver_property_sales
), marked AS (
    SELECT day, day IN (SELECT date FROM silver_weather) AS covered FROM days
), runs AS (
    SELECT *, count(*) FILTER (covered) OVER (ORDER BY day) AS covered_so_far FROM marked
)
SELECT min(day) AS gap_start, max(day) AS gap_end, count(DISTINCT day)::INTEGER AS day_count,
    count(sale_price) AS sales_count, coalesce(sum(sale_price), 0)::BIGINT AS sales_value
FROM runs LEFT JOIN silver_property_sales ON sale_date = day
WHERE NOT covered
GROUP BY covered_so_far
