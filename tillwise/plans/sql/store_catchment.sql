-- uses: household_store, segmented_buyers
SELECT store_id, row_number() OVER (ORDER BY count(*) DESC, store_id)::INT AS list_rank, count(*) AS n_households,
       avg(coalesce(lifetime_spend, 0)) AS avg_lifetime_spend, count(*) FILTER (rfm_segment = 'Champions') AS champions
FROM household_store
LEFT JOIN segmented_buyers USING (household_key)
GROUP BY store_id
QUALIFY list_rank <= 10
