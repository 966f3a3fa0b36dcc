-- uses: areas_by_source
SELECT own.*, count(other.source) > 0 AS name_in_other_borough
FROM areas_by_source AS own
LEFT JOIN areas_by_source AS other ON own.source <> other.source AND own.neighbourhood = other.neighbourhood
GROUP BY own.source, own.borough_name, own.neighbourhood, own.row_count
HAVING count(*) FILTER (own.borough_name = other.borough_name) = 0
