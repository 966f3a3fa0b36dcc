-- uses: typed_sales
SELECT borough,
    CASE borough WHEN 1 THEN 'Manhattan' WHEN 2 THEN 'Bronx' WHEN 3 THEN 'Brooklyn' WHEN 4 THEN 'Queens'
                 WHEN 5 THEN 'Staten Island' ELSE 'Unknown' END AS borough_name,
    upper(neighborhood) AS neighborhood, building_class_category, address, land_square_feet, gross_square_feet,
    year_built, sale_price, sale_date, delivered_at
FROM (SELECT DISTINCT * FROM typed_sales)
WHERE raw.borough IS NOT NULL AND sale_price > 10000 AND gross_square_feet > 0 AND land_square_feet > 0
  AND year_built BETWEEN 1800 AND 2026
