-- Every record of every landed CSV file as a list of fields, found by counting quotes; `line` 0 is the header.
WITH pieces AS (
    SELECT path, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT path, regexp_extract_all(regexp_replace(content, '^\x{FEFF}', '') || chr(10), '[^,\n]*[,\n]') AS parts
        FROM landing_files
        WHERE ends_with(path, '.csv')
    )
), quoting AS (
    SELECT *, sum(length(piece) - length(replace(piece, '"', '')))
        OVER (PARTITION BY path ORDER BY place) % 2 = 0 AS closes
    FROM pieces
), numbered AS (
    SELECT *, count(*) FILTER (closes) OVER earlier AS field_number,
        count(*) FILTER (closes AND ends_with(piece, chr(10))) OVER earlier AS record_number
    FROM quoting
    WINDOW earlier AS (PARTITION BY path ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), cells AS (
    SELECT path, record_number, field_number,
        regexp_replace(string_agg(piece, '' ORDER BY place), '(,|\r?\n)$', '') AS cell
    FROM numbered
    GROUP BY ALL
)
SELECT path, row_number() OVER (PARTITION BY path ORDER BY record_number) - 1 AS line,
    list(nullif(if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '') ORDER BY field_number) AS fields
FROM cells
GROUP BY path, record_number
HAVING count(*) > 1 OR max(cell) <> ''
