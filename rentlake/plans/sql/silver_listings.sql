-- uses: typed_listings
SELECT * EXCLUDE (raw)
FROM (SELECT DISTINCT * FROM typed_listings)
WHERE neighbourhood_group IS NOT NULL AND price > 20 AND minimum_nights >= 1 AND number_of_reviews > 0
  AND availability_365 BETWEEN 31 AND 365
