-- uses: profile_lists, buyers, household_store, campaign_counts
WITH profiles AS (
    SELECT 1 AS profiles,
           (coalesce(lifetime_spend, 0) > 0)::INT AS spend_positive,
           (coalesce(lifetime_spend, 0) = 0)::INT AS spend_zero,
           len(commodity_list) AS has_categories,
           len(basket_list) AS has_transactions,
           n_campaigns AS has_campaigns,
           len(label_list) AS has_segments,
           (longitude + latitude IS NOT NULL)::INT AS has_location,
           0 AS has_churn_score
    FROM profile_lists
    JOIN household_store USING (household_key)
    JOIN campaign_counts USING (household_key)
    LEFT JOIN buyers USING (household_key)
)
SELECT check_name,
       count(*) FILTER (entries > 0) AS n_profiles,
       100 * n_profiles / count(*) AS pct_of_households,
       avg(entries) FILTER (check_name IN ('has_categories', 'has_transactions', 'has_campaigns', 'has_segments'))
           AS avg_length
FROM (UNPIVOT profiles ON COLUMNS(*) INTO NAME check_name VALUE entries)
GROUP BY check_name
