-- uses: scored_listings
SELECT id, name, neighbourhood, neighbourhood_group, price, room_type, number_of_reviews, rental_yield, occupancy_rate,
    price_difference_percentage, listing_score,
    rank() OVER (PARTITION BY neighborhood ORDER BY round(listing_score, 6) DESC)::INTEGER AS rank
FROM scored_listings
QUALIFY rank <= 3
ORDER BY round(listing_score, 6) DESC, id, name NULLS FIRST, neighbourhood, neighbourhood_group, price,
    room_type NULLS FIRST, number_of_reviews
LIMIT 10
