-- The updates that carry a listing which passes the tests.
-- uses: typed_updates
SELECT *
FROM typed_updates
WHERE neighbourhood_group IS NOT NULL AND price > 20 AND minimum_nights >= 1 AND number_of_reviews > 0
  AND availability_365 BETWEEN 31 AND 365 AND change_type <> 'delete'
