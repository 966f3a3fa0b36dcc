-- uses: silver_listings
SELECT * FROM silver_listings WHERE latitude BETWEEN 40 AND 42 AND longitude BETWEEN -75 AND -73
