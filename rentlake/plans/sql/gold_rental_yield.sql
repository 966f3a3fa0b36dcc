-- uses: gold_investment_opportunities
SELECT neighborhood AS neighbourhood, borough_name AS neighbourhood_group, avg_rental_price, avg_sale_price,
    rental_yield
FROM gold_investment_opportunities
ORDER BY rental_yield DESC
