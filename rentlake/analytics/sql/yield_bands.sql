-- uses: gold_property_revenue, gold_rental_yield
SELECT *, CASE WHEN round(yield_percent, 6) > 7 THEN 'high' WHEN round(yield_percent, 6) >= 5 THEN 'good'
               WHEN round(yield_percent, 6) >= 3 THEN 'moderate' ELSE 'low' END AS yield_band
FROM (
    SELECT 'borough' AS level, borough_name, NULL AS neighbourhood, roi AS yield_percent FROM gold_property_revenue
    UNION ALL
    SELECT 'area', neighbourhood_group, neighbourhood, rental_yield FROM gold_rental_yield
)
