-- uses: typed_sales
SELECT borough,
    coalesce(['Manhattan', 'Bronx', 'Brooklyn', 'Queens', 'Staten Island'][greatest(borough, 0)], 'Unknown')
        AS borough_name,
    upper(neighborhood) AS neighborhood, building_class_category, address, land_square_feet, gross_square_feet,
    year_built, sale_price, sale_date, min(delivered_at) AS first_delivered_at,
    count(DISTINCT (row_index, delivered_at)) AS submissions
FROM typed_sales
WHERE raw.borough IS NOT NULL AND sale_price > 10000 AND gross_square_feet > 0 AND land_square_feet > 0
  AND year_built BETWEEN 1800 AND 2026
GROUP BY (raw.borough, raw.land_square_feet, raw.gross_square_feet, raw.year_built, raw.sale_price, raw.sale_date),
    borough, typed_sales.neighborhood, building_class_category, address, land_square_feet, gross_square_feet,
    year_built, sale_price, sale_date
