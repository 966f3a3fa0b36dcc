-- uses: landing_zone_check
SELECT folder, if(folder = '', 0, len(string_split(folder, '/')))::INTEGER AS depth, count(*) AS file_count,
    count(*) FILTER (size_bytes = 0) AS empty_count, sum(size_bytes)::BIGINT AS total_bytes,
    max(size_bytes) AS largest_bytes, max(modified_at) AS last_modified_at
FROM (
    SELECT *, unnest(list_distinct(
        [''] || [left(path, place - 1) FOR place IN range(1, length(path) + 1) IF path[place] = '/']
    )) AS folder
    FROM landing_zone_check
)
GROUP BY folder
