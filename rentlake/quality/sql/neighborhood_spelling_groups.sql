-- uses: areas_by_source
WITH RECURSIVE areas AS (
    SELECT borough_name, neighbourhood AS name, sum(row_count)::BIGINT AS row_count
    FROM areas_by_source
    WHERE neighbourhood <> ''
    GROUP BY ALL
), edits AS (
    SELECT a.borough_name, a.name AS one, b.name AS other
    FROM areas AS a JOIN areas AS b ON a.borough_name = b.borough_name AND length(a.name) - length(b.name) IN (0, 1)
    WHERE list_bool_or([
        left(a.name, i) = left(b.name, i)
        AND right(a.name, length(a.name) - i - 1) = right(b.name, length(a.name) - i - 1)
        FOR i IN range(length(a.name))])
), links AS (
    SELECT * FROM edits UNION SELECT borough_name, other, one FROM edits
), reached AS (
    SELECT borough_name, name AS start, name FROM areas
    UNION
    SELECT links.borough_name, start, other
    FROM reached JOIN links ON reached.borough_name = links.borough_name AND name = one
)
SELECT borough_name, start AS neighbourhood, max(row_count) FILTER (name = start) AS row_count,
    first(name ORDER BY row_count DESC, name) AS canonical_name, count(*) AS group_size
FROM reached JOIN areas USING (borough_name, name)
GROUP BY borough_name, start
