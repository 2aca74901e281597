-- uses: metrics_mart_trends, metrics_mart_demographics, metrics_mart_categories, exposure_by_spend_quintile
WITH rates AS (
    SELECT spend_quintile, exposure_rate_pct AS rate, 'quintile_' || spend_quintile AS label, top_bottom_ratio
    FROM exposure_by_spend_quintile
), targeting (metric_name, amount, metric_label) AS (
    SELECT 'exposure_rate_' || label, rate, label FROM rates
    UNION ALL
    SELECT 'bottom_quintile_exposure_rate_pct', rate, label FROM rates WHERE spend_quintile = 1
    UNION ALL
    SELECT 'top_quintile_exposure_rate_pct', rate, label FROM rates WHERE spend_quintile = 5
    UNION ALL
    SELECT 'top_vs_bottom_exposure_ratio', round_even(round(10 * max(top_bottom_ratio), 9), 0) / 10, NULL FROM rates
), store AS (
    SELECT 'Q1_spending_trends' AS section, *, NULL::VARCHAR AS metric_label FROM metrics_mart_trends
    UNION ALL
    SELECT 'Q2_demographics', * FROM metrics_mart_demographics
    UNION ALL
    SELECT 'Q3_category_growth', * FROM metrics_mart_categories
    UNION ALL
    SELECT 'Q4_campaign_bias', metric_name, amount::DECIMAL(18, 4), metric_label FROM targeting
)
SELECT *, count(*) OVER (PARTITION BY section) AS n_metrics
FROM store
