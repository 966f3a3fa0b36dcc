-- uses: typed_listings
WITH judged AS (
    SELECT raw, concat_ws(',',
        if(neighbourhood_group IS NOT NULL, NULL, 'neighbourhood_group'),
        if(price > 20, NULL, 'price'),
        if(minimum_nights >= 1, NULL, 'minimum_nights'),
        if(number_of_reviews > 0, NULL, 'number_of_reviews'),
        if(availability_365 BETWEEN 31 AND 365, NULL, 'availability_365')) AS failed_columns, count(*) AS copies
    FROM typed_listings
    GROUP BY ALL
)
SELECT raw.id, raw.neighbourhood_group, raw.price, raw.minimum_nights, raw.number_of_reviews, raw.availability_365,
    failed_columns, copies
FROM judged
WHERE failed_columns <> ''
