-- uses: gold_neighborhood_stats
SELECT *
FROM gold_neighborhood_stats
ORDER BY listing_count DESC, avg_rental_price DESC, neighbourhood NULLS FIRST, neighbourhood_group
LIMIT 10
