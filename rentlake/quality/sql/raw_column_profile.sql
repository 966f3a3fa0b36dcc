-- Joining each table to one empty row keeps the columns of a table that has no rows.
WITH sales AS (
    SELECT * REPLACE (strftime(delivered_at, '%Y-%m-%d %H:%M:%S.%f') AS delivered_at) FROM property_sales
), cells AS (
    SELECT * FROM (
        FROM (SELECT 'listings' AS table_name) LEFT JOIN (SELECT 1 AS present, COLUMNS(*)::VARCHAR FROM listings) ON true
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, present))))
    UNION ALL
    SELECT * FROM (
        FROM (SELECT 'property_sales' AS table_name) LEFT JOIN (SELECT 1 AS present, COLUMNS(*)::VARCHAR FROM sales) ON true
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, present))))
    UNION ALL
    SELECT * FROM (
        FROM (SELECT 'weather_sheet' AS table_name)
        LEFT JOIN (SELECT 1 AS present, COLUMNS(*)::VARCHAR FROM weather_sheet) ON true
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, present))))
)
SELECT table_name, column_name, count(present) AS row_count, count(present) - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count, count(DISTINCT cell) AS distinct_count,
    first(cell ORDER BY copies DESC, cell) AS top_value, max(copies) AS top_count,
    max(length(cell))::INTEGER AS max_length
FROM (SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS copies FROM cells)
GROUP BY table_name, column_name
