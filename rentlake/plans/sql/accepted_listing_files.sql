-- uses: landed_records
SELECT path
FROM landed_records
WHERE starts_with(path, 'landing-zone/listings/') AND line = 0 AND fields = [
    'id', 'name', 'host_id', 'neighbourhood_group', 'neighbourhood', 'latitude', 'longitude', 'room_type', 'price',
    'minimum_nights', 'number_of_reviews', 'last_review', 'reviews_per_month', 'availability_365']
