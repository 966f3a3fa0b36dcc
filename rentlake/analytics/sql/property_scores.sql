-- uses: scored_sales
SELECT address, neighborhood, borough_name, sale_date, sale_price, price_difference_percentage, property_score, rank
FROM scored_sales
