-- uses: area_listings, area_sales
SELECT neighborhood AS neighbourhood, borough_name, room_type, building_class_category, listing_count, sales_count,
    avg_rental_price, avg_sale_price, avg_rental_price * 365 * 0.7 / avg_sale_price * 100 AS rental_yield
FROM (
    SELECT neighborhood, borough_name, room_type, count(*) AS listing_count, avg(price) AS avg_rental_price
    FROM area_listings GROUP BY ALL
) JOIN (
    SELECT neighborhood, borough_name, building_class_category, count(*) AS sales_count,
        avg(sale_price) AS avg_sale_price
    FROM area_sales GROUP BY ALL
) USING (neighborhood, borough_name)
