-- uses: gold_rentals, gold_high_demand_neighborhoods
SELECT neighbourhood, building_class_category, sum(rental_count)::BIGINT AS rental_count
FROM gold_rentals
WHERE neighbourhood IN (SELECT neighbourhood FROM gold_high_demand_neighborhoods)
GROUP BY ALL
ORDER BY 3 DESC
