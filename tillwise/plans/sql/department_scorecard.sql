-- uses: metrics_mart_categories
SELECT metric_label,
       max(metric_value) FILTER (starts_with(metric_name, 'dept_revenue_share_')) AS revenue_share_pct,
       max(metric_value) FILTER (starts_with(metric_name, 'dept_yoy_growth_')) AS yoy_growth_pct
FROM metrics_mart_categories
WHERE metric_label IS NOT NULL
GROUP BY metric_label
