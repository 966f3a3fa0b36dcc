-- uses: area_sales
SELECT neighborhood, borough_name, avg(sale_price) AS avg_sale_price, count(*) AS sales_count
FROM area_sales
GROUP BY ALL
