-- Every sale in an area with figures, scored and ranked under its neighbourhood name.
-- uses: area_sales, gold_investment_opportunities
SELECT *, (sale_price - avg_sale_price) / avg_sale_price * 100 AS price_difference_percentage,
    rental_yield + 100 / price_to_rent_ratio + occupancy_rate / 2 - abs(price_difference_percentage) AS property_score,
    rank() OVER (PARTITION BY neighborhood ORDER BY round(property_score, 6) DESC)::INTEGER AS rank
FROM area_sales JOIN gold_investment_opportunities USING (neighborhood, borough_name)
