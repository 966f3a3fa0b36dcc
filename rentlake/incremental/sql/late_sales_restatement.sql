-- uses: silver_property_sales
SELECT sale_month, borough_name, count(*) AS sales_count, avg(sale_price) AS avg_sale_price,
    count(*) FILTER (NOT is_newest) AS previous_count, avg(sale_price) FILTER (NOT is_newest) AS previous_avg_price,
    bool_or(bool_or(is_newest)) OVER (PARTITION BY sale_month) AS month_rewritten
FROM (
    SELECT *, date_trunc('month', sale_date)::DATE AS sale_month,
        delivered_at = (SELECT max(delivered_at) FROM property_sales) AS is_newest
    FROM silver_property_sales
    WHERE sale_date IS NOT NULL
)
GROUP BY sale_month, borough_name
