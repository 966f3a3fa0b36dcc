-- Every raw sale with its numbers and date converted; `raw` is the row as it was.
SELECT raw, raw.* REPLACE (
    TRY_CAST(regexp_extract(borough, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1) AS INTEGER) AS borough,
    TRY_CAST(regexp_extract(land_square_feet, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1) AS INTEGER) AS land_square_feet,
    TRY_CAST(regexp_extract(gross_square_feet, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1) AS INTEGER) AS gross_square_feet,
    TRY_CAST(regexp_extract(year_built, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1) AS INTEGER) AS year_built,
    TRY_CAST(regexp_extract(sale_price, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1) AS INTEGER) AS sale_price,
    TRY_CAST(regexp_extract(sale_date, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]|\s*$)', 1) AS DATE) AS sale_date)
FROM property_sales AS raw
