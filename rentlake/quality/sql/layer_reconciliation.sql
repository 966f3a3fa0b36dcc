-- uses: gold_investment_opportunities, silver_weather
WITH counts (table_name, raw_rows, distinct_rows, clean_rows, matched_rows) AS (
    SELECT 'listings', (SELECT count(*) FROM listings), (SELECT count(*) FROM (SELECT DISTINCT * FROM listings)),
        (SELECT count(*) FROM silver_listings),
        (SELECT count(*) FROM area_listings JOIN gold_investment_opportunities USING (neighborhood, borough_name))
    UNION ALL
    SELECT 'property_sales', (SELECT count(*) FROM property_sales),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM property_sales)), (SELECT count(*) FROM silver_property_sales),
        (SELECT count(*) FROM area_sales JOIN gold_investment_opportunities USING (neighborhood, borough_name))
    UNION ALL
    SELECT 'weather_sheet', (SELECT count(*) FROM weather_sheet),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM weather_sheet)), (SELECT count(*) FROM silver_weather),
        (SELECT count(*) FROM silver_weather SEMI JOIN silver_property_sales ON date = sale_date)
)
SELECT table_name, raw_rows, raw_rows - distinct_rows AS repeated_rows, distinct_rows - clean_rows AS rejected_rows,
    clean_rows - matched_rows AS unmatched_rows, matched_rows
FROM counts
