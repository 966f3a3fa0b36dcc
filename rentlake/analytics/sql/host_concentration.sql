-- uses: area_listings
WITH offers AS (
    SELECT DISTINCT neighborhood, borough_name, host_id, id
    FROM area_listings
    WHERE host_id IS NOT NULL AND neighborhood IS NOT NULL
)
SELECT neighborhood AS neighbourhood, borough_name AS neighbourhood_group, sum(held)::BIGINT AS offer_count,
    count(*) AS host_count, first(host_id ORDER BY held DESC, host_id) AS top_host_id,
    max(held) / sum(held) AS top_host_share, sum(if(ids >= 2, held, 0)) / sum(held) AS multi_host_share
FROM (SELECT neighborhood, borough_name, host_id, count(*) AS held FROM offers GROUP BY ALL)
JOIN (SELECT host_id, count(DISTINCT id) AS ids FROM offers GROUP BY ALL) USING (host_id)
GROUP BY neighborhood, borough_name
