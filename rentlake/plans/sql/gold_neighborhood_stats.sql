-- uses: area_listings
SELECT neighborhood AS neighbourhood, neighbourhood_group, count(*) AS listing_count, avg(price) AS avg_rental_price,
    avg(number_of_reviews) AS avg_reviews, avg(availability_365) AS avg_availability
FROM area_listings
GROUP BY neighborhood, neighbourhood_group
