WITH keys (table_name, repeats) AS (
    SELECT 'fact_transactions', count(*) FROM (SELECT * EXCLUDE (transaction_id) FROM fact_transactions) AS line GROUP BY line
    UNION ALL
    SELECT 'campaign_desc', count(*) FROM campaign_desc GROUP BY campaign
    UNION ALL
    SELECT 'campaign_table', count(*) FROM campaign_table GROUP BY household_key, campaign
    UNION ALL
    SELECT 'coupon', count(*) FROM coupon GROUP BY campaign, coupon_upc, product_id
    UNION ALL
    SELECT 'coupon_redempt', count(*) FROM coupon_redempt GROUP BY household_key, day, coupon_upc, campaign
)
SELECT table_name, sum(repeats)::BIGINT AS n_rows, count(*) AS n_keys, count(*) FILTER (repeats > 1) AS n_repeated_keys,
       n_rows - n_keys AS n_extra_rows, max(repeats) AS max_repeats
FROM keys
GROUP BY table_name
