-- uses: area_sales
SELECT load_year, neighborhood, borough_name, count(*) FILTER (year(delivered_at) = load_year) AS added_count,
    count(*) AS sales_count, avg(sale_price) AS avg_sale_price
FROM (SELECT DISTINCT year(delivered_at)::INTEGER AS load_year FROM property_sales)
JOIN area_sales ON year(delivered_at) <= load_year
GROUP BY load_year, neighborhood, borough_name
