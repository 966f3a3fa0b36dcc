-- uses: gold_investment_opportunities
SELECT row_number() OVER best_first::INTEGER AS position, *
FROM gold_investment_opportunities
WINDOW best_first AS (ORDER BY round(occupancy_rate, 6) DESC, listing_count DESC, neighborhood, borough_name)
QUALIFY position <= 10
