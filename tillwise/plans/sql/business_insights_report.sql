-- uses: yoy_weekly, demographic_signal, revenue_concentration, lift_by_campaign_type, exposure_by_spend_quintile
-- uses: weekly_tier_share, priority_retention_list, segment_profile
SELECT 'yoy_growth_pct' AS finding, max(avg_matched_change_pct) AS finding_value, NULL::VARCHAR AS finding_label
FROM yoy_weekly
UNION ALL
SELECT 'strongest_demographic', max(spend_spread), max(attribute) FROM demographic_signal WHERE signal_rank = 1
UNION ALL
SELECT 'top_department', max(revenue_share_pct), max(department) FROM revenue_concentration WHERE revenue_rank = 1
UNION ALL
SELECT 'best_campaign_type', max(avg_spend_lift), first(campaign_type ORDER BY avg_spend_lift DESC, campaign_type)
FROM lift_by_campaign_type WHERE campaign_type IS NOT NULL
UNION ALL
SELECT 'exposure_ratio', max(top_bottom_ratio), NULL FROM exposure_by_spend_quintile
UNION ALL
SELECT 'trade_down_corr', max(ppd_budget_corr), NULL FROM weekly_tier_share
UNION ALL
SELECT 'priority_households', count(*), NULL FROM priority_retention_list
UNION ALL
SELECT 'other_segment_campaigns', max(avg_campaigns), NULL FROM segment_profile WHERE rfm_segment = 'Other'
