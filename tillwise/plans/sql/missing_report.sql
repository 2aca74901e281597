WITH records AS (
    SELECT 'fact_transactions' AS table_name, to_json(fact_transactions) AS record FROM fact_transactions
    UNION ALL SELECT 'dim_demographics', to_json(dim_demographics) FROM dim_demographics
    UNION ALL SELECT 'campaign_table', to_json(campaign_table) FROM campaign_table
    UNION ALL SELECT 'coupon', to_json(coupon) FROM coupon
    UNION ALL SELECT 'coupon_redempt', to_json(coupon_redempt) FROM coupon_redempt
), cells AS (
    SELECT table_name, cell.key AS column_name, cell.value AS content
    FROM (SELECT table_name, unnest(map_entries(record::MAP(VARCHAR, VARCHAR))) AS cell FROM records)
), parents (column_name, content, is_known) AS (
    SELECT 'household_key', household_key::VARCHAR, true FROM dim_households
    UNION SELECT 'product_id', product_id::VARCHAR, true FROM dim_products
    UNION SELECT 'store_id', store_id::VARCHAR, true FROM dim_stores
    UNION SELECT 'campaign', campaign::VARCHAR, true FROM campaign_desc
), checked AS (
    SELECT *, column_name IN ('household_key', 'product_id', 'store_id', 'campaign') AS has_parent,
           CASE WHEN is_known IS NULL THEN content END AS unmatched
    FROM cells
    LEFT JOIN parents USING (column_name, content)
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(content) AS n_null,
       CASE WHEN has_parent THEN count(unmatched) END AS n_unmatched_rows,
       CASE WHEN has_parent THEN count(DISTINCT unmatched) END AS n_unmatched_keys
FROM checked
GROUP BY table_name, column_name, has_parent
