-- uses: area_listings, area_sales
SELECT CASE grouping(borough_name, neighborhood) WHEN 0 THEN 'area' WHEN 1 THEN 'borough' ELSE 'city' END AS level,
    borough_name, neighborhood AS neighbourhood, count(price) AS listing_count, count(sale_price) AS sales_count,
    avg(price) AS avg_rental_price, avg(sale_price) AS avg_sale_price,
    avg(price) * 365 * 0.7 / avg(sale_price) * 100 AS rental_yield
FROM (
    SELECT borough_name, neighborhood, price FROM area_listings
    UNION ALL BY NAME
    SELECT borough_name, neighborhood, sale_price FROM area_sales
)
GROUP BY ROLLUP (borough_name, neighborhood)
