SELECT 'fact_transactions' AS table_name, count(*) AS n_rows FROM fact_transactions
UNION ALL SELECT 'dim_households', count(*) FROM dim_households
UNION ALL SELECT 'dim_demographics', count(*) FROM dim_demographics
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'dim_stores', count(*) FROM dim_stores
UNION ALL SELECT 'household_labels', count(*) FROM household_labels
UNION ALL SELECT 'campaign_desc', count(*) FROM campaign_desc
UNION ALL SELECT 'campaign_table', count(*) FROM campaign_table
UNION ALL SELECT 'coupon', count(*) FROM coupon
UNION ALL SELECT 'coupon_redempt', count(*) FROM coupon_redempt
UNION ALL SELECT 'feed_payloads', count(*) FROM feed_payloads
UNION ALL SELECT 'scoring_requests', count(*) FROM scoring_requests
