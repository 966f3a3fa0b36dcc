WITH files AS (
    SELECT path, modified_at, encode(content) AS content FROM landing_files
    UNION ALL
    SELECT path, modified_at, content FROM weather_workbooks
)
SELECT path, modified_at, octet_length(content) AS size_bytes,
    first(path) OVER copies AS first_path, first(modified_at) OVER copies AS first_modified_at
FROM files
WHERE octet_length(content) > 0
WINDOW copies AS (PARTITION BY content ORDER BY modified_at, path)
QUALIFY path <> first_path
