-- uses: gold_investment_opportunities
SELECT neighborhood AS neighbourhood, borough_name, median_rental_price, median_sale_price,
    median_rental_price * 365 * 0.7 / median_sale_price * 100 AS median_yield, rental_yield AS mean_yield
FROM gold_investment_opportunities
JOIN (SELECT neighborhood, borough_name, median(price) AS median_rental_price FROM area_listings GROUP BY ALL)
    USING (neighborhood, borough_name)
JOIN (SELECT neighborhood, borough_name, median(sale_price) AS median_sale_price FROM area_sales GROUP BY ALL)
    USING (neighborhood, borough_name)
