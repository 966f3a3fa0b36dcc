-- uses: landing_header_map
WITH cells AS (
    SELECT titles.path, position, line, trim(fields[position + 1], ' ') AS text,
        regexp_full_match(text, '[+-]?[0-9]+') AS is_whole,
        regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
            AND TRY_CAST(left(text, 10) AS DATE) IS NOT NULL AS is_time
    FROM landing_header_map AS titles
    LEFT JOIN landed_records AS records ON titles.path = records.path AND line > 0
)
SELECT path, position,
    CASE count(text)
        WHEN 0 THEN 'string'
        WHEN count(TRY_CAST(text AS INTEGER)) FILTER (is_whole) THEN 'int'
        WHEN count(TRY_CAST(text AS BIGINT)) FILTER (is_whole) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
        WHEN count(*) FILTER (is_time AND length(text) = 10) THEN 'date'
        WHEN count(*) FILTER (is_time) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(text) AS value_count, count(line) - count(text) AS null_count
FROM cells
GROUP BY path, position
