SELECT 'text' AS kind, path, string_split(path, '/')[-1] AS file_name, strlen(content) AS size_bytes, modified_at
FROM landing_files
UNION ALL
SELECT 'workbook', path, string_split(path, '/')[-1], octet_length(content), modified_at
FROM weather_workbooks
