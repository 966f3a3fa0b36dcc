-- uses: area_sales, gold_neighborhood_stats
WITH months AS (
    SELECT DISTINCT neighborhood, borough_name, date_trunc('month', sale_date)::DATE AS sale_month FROM area_sales
), figures AS (
    SELECT neighborhood, borough_name, sale_month, count(*) FILTER (age = 0) AS sales_count,
        count(*) FILTER (age < 12) AS trailing_count, avg(sale_price) FILTER (age < 12) AS trailing_avg_price,
        (trailing_avg_price / avg(sale_price) FILTER (age >= 12) - 1) * 100 AS yearly_change_percent
    FROM (
        SELECT *, date_diff('month', date_trunc('month', sale_date), sale_month) AS age
        FROM months JOIN area_sales USING (neighborhood, borough_name)
    )
    WHERE age BETWEEN 0 AND 23
    GROUP BY neighborhood, borough_name, sale_month
)
SELECT neighborhood AS neighbourhood, figures.* EXCLUDE (neighborhood),
    avg_rental_price * 365 * 0.7 / trailing_avg_price * 100 AS rental_yield
FROM figures
LEFT JOIN gold_neighborhood_stats ON neighborhood = neighbourhood AND borough_name = neighbourhood_group
