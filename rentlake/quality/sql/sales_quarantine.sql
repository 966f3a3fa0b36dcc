-- uses: typed_sales
WITH judged AS (
    SELECT DISTINCT raw, CASE
        WHEN raw.borough IS NULL THEN ('borough', raw.borough, borough)
        WHEN (sale_price > 10000) IS NOT TRUE THEN ('sale_price', raw.sale_price, sale_price)
        WHEN (gross_square_feet > 0) IS NOT TRUE THEN ('gross_square_feet', raw.gross_square_feet, gross_square_feet)
        WHEN (land_square_feet > 0) IS NOT TRUE THEN ('land_square_feet', raw.land_square_feet, land_square_feet)
        WHEN (year_built BETWEEN 1800 AND 2026) IS NOT TRUE THEN ('year_built', raw.year_built, year_built)
    END AS failure
    FROM typed_sales
)
SELECT raw.row_index, raw.address, failure[1] AS failed_column, failure[2] AS raw_value,
    CASE WHEN failure[2] IS NULL THEN 'missing'
         WHEN failure[3] IS NULL THEN 'unreadable' ELSE 'out_of_range' END AS reason
FROM judged
WHERE failure IS NOT NULL
