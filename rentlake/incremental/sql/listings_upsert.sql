-- uses: silver_listings, clean_upserts
SELECT * FROM silver_listings WHERE id NOT IN (SELECT id FROM listing_updates)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at, received_at, change_type)
FROM clean_upserts
WHERE update_id IN (SELECT last(update_id ORDER BY changed_at, update_id) FROM listing_updates GROUP BY id)
