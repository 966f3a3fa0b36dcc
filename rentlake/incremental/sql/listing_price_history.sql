-- uses: typed_updates
WITH states AS (
    SELECT id, changed_at, price, if(change_type = 'delete', 'deleted', coalesce(price::VARCHAR, 'unpriced')) AS state
    FROM typed_updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY id, changed_at)
), starts AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY changed_at)
)
SELECT id, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at) AS valid_to, price,
    valid_to IS NULL AS is_current
FROM starts
QUALIFY state <> 'deleted'
