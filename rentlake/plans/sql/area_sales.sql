-- The clean sales with the neighbourhood in the form of an area.
-- uses: silver_property_sales
SELECT * REPLACE (upper(trim(neighborhood, ' ')) AS neighborhood) FROM silver_property_sales
