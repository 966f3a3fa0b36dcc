-- uses: scored_listings
SELECT neighborhood AS neighbourhood, neighbourhood_group, id, name, room_type, price, number_of_reviews, listing_score,
    rank() OVER (PARTITION BY neighborhood, borough_name ORDER BY round(listing_score, 6) DESC)::INTEGER AS rank
FROM scored_listings
QUALIFY rank <= 3
