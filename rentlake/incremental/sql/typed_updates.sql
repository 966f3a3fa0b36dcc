-- Every distinct listing update with its numbers converted.
SELECT DISTINCT raw.* REPLACE (
    TRY_CAST(regexp_extract(latitude, '^\s*([+-]?\d+(\.\d+)?)\s*$', 1) AS FLOAT) AS latitude,
    TRY_CAST(regexp_extract(longitude, '^\s*([+-]?\d+(\.\d+)?)\s*$', 1) AS FLOAT) AS longitude,
    TRY_CAST(regexp_extract(price, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1) AS INTEGER) AS price,
    TRY_CAST(regexp_extract(minimum_nights, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1) AS INTEGER) AS minimum_nights,
    TRY_CAST(regexp_extract(number_of_reviews, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1) AS INTEGER) AS number_of_reviews,
    TRY_CAST(regexp_extract(reviews_per_month, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1) AS INTEGER) AS reviews_per_month,
    TRY_CAST(regexp_extract(availability_365, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1) AS INTEGER) AS availability_365)
FROM listing_updates AS raw
