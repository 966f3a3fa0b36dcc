-- uses: accepted_listing_files
SELECT fields[1] AS id, fields[2] AS name, fields[3] AS host_id, fields[4] AS neighbourhood_group,
    fields[5] AS neighbourhood, fields[6] AS latitude, fields[7] AS longitude, fields[8] AS room_type,
    fields[9] AS price, fields[10] AS minimum_nights, fields[11] AS number_of_reviews, fields[12] AS last_review,
    fields[13] AS reviews_per_month, fields[14] AS availability_365
FROM landed_records JOIN accepted_listing_files USING (path)
WHERE line > 0
