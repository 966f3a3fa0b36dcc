-- uses: gold_investment_opportunities
SELECT row_number() OVER best_first::INTEGER AS position, *
FROM (
    SELECT *, rental_yield + 100 / price_to_rent_ratio + occupancy_rate / 2 AS investment_score
    FROM gold_investment_opportunities
)
WINDOW best_first AS (ORDER BY round(investment_score, 6) DESC, neighborhood, borough_name)
QUALIFY position <= 10
