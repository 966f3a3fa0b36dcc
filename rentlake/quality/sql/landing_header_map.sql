-- uses: landed_records
WITH titles AS (
    SELECT path, (generate_subscripts(fields, 1) - 1)::INTEGER AS position, unnest(fields) AS raw_name
    FROM landed_records
    WHERE line = 0
), tidied AS (
    SELECT *, replace(regexp_replace(raw_name, '^\s+|\s+$', '', 'g'), ' ', '_') AS joined,
        CASE WHEN raw_name IS NULL THEN '_c' || position WHEN joined = '' THEN 'Unnamed_Column' ELSE joined END AS name
    FROM titles
), named AS (
    SELECT *, if(count(*) OVER (PARTITION BY path, lower(name)) > 1, name || position, name) AS bronze_name FROM tidied
)
SELECT path, position, raw_name, bronze_name, lower(bronze_name) AS silver_name FROM named
