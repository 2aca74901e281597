-- uses: spend_by_level, demographic_signal
WITH third AS (SELECT * FROM spend_by_level WHERE attribute = 'classification_3'),
leader AS (SELECT * FROM spend_by_level WHERE attribute = 'classification_2' AND level_rank = 1),
strongest AS (SELECT * FROM demographic_signal WHERE signal_rank = 1),
metrics (metric_name, amount, metric_label) AS (
    SELECT 'classification_3_top_group', avg_lifetime_spend, level_value FROM third WHERE level_rank = 1
    UNION ALL
    SELECT 'classification_3_bottom_group', avg_lifetime_spend, level_value FROM third WHERE premium_over_next IS NULL
    UNION ALL
    SELECT 'classification_3_spend_spread', coalesce(sum(premium_over_next), 0), NULL FROM third GROUP BY attribute
    UNION ALL
    SELECT 'classification_3_n_levels', count(*), NULL FROM third GROUP BY attribute
    UNION ALL
    SELECT 'classification_3_avg_spend_level_' || replace(level_value, ' ', '_'),
           arg_max(avg_lifetime_spend, level_rank), arg_max(level_value, level_rank)
    FROM third GROUP BY 1
    UNION ALL
    SELECT 'classification_2_top_group_avg_spend', avg_lifetime_spend, level_value FROM leader
    UNION ALL
    SELECT 'classification_2_premium_over_second', premium_over_next, NULL FROM leader WHERE premium_over_next IS NOT NULL
    UNION ALL
    SELECT 'strongest_signal_classification', NULL, attribute FROM strongest
    UNION ALL
    SELECT 'strongest_signal_spread', spend_spread, NULL FROM strongest
)
SELECT metric_name, amount::DECIMAL(18, 4) AS metric_value, metric_label
FROM metrics
