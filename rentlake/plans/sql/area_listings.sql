-- The clean listings with their area.
-- uses: silver_listings
SELECT *, upper(trim(neighbourhood, ' ')) AS neighborhood, neighbourhood_group AS borough_name FROM silver_listings
