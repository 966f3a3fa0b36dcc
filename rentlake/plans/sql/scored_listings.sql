-- Every listing in an area with figures, scored.
-- uses: area_listings, gold_investment_opportunities
SELECT *, (price - avg_rental_price) / avg_rental_price * 100 AS price_difference_percentage,
    rental_yield + occupancy_rate / 2 + number_of_reviews / 10 - abs(price_difference_percentage) AS listing_score
FROM area_listings JOIN gold_investment_opportunities USING (neighborhood, borough_name)
