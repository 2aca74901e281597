-- uses: recent_transactions
WITH last_located AS (
    SELECT household_key, store_id AS last_store
    FROM recent_transactions
    JOIN dim_stores USING (store_id)
    WHERE line_rank = 1 AND longitude IS NOT NULL AND latitude IS NOT NULL
)
SELECT household_key, coalesce(last_store, 367) AS store_id, last_store IS NULL AS is_default, longitude, latitude
FROM dim_households
LEFT JOIN last_located USING (household_key)
LEFT JOIN dim_stores ON dim_stores.store_id = coalesce(last_store, 367)
