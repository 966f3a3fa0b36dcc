-- A full snapshot of the listings for every month.
-- uses: silver_listings, clean_upserts
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(changed_at)), max(changed_at), INTERVAL 1 MONTH))::DATE
        AS month
    FROM listing_updates
), newest AS (
    SELECT month, id, last(update_id ORDER BY changed_at, update_id) AS update_id
    FROM months JOIN listing_updates ON changed_at < month + INTERVAL 1 MONTH
    GROUP BY month, id
), snapshots AS (
    SELECT month, neighbourhood, neighbourhood_group, price
    FROM (SELECT * FROM months, silver_listings) ANTI JOIN newest USING (month, id)
    UNION ALL
    SELECT month, neighbourhood, neighbourhood_group, price FROM newest JOIN clean_upserts USING (update_id)
)
SELECT month, upper(trim(neighbourhood, ' ')) AS neighborhood, neighbourhood_group AS borough_name,
    count(*) AS listing_count, avg(price) AS avg_rental_price
FROM snapshots
GROUP BY ALL
