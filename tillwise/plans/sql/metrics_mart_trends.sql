-- uses: steady_weekly_spend, weekly_spend, yoy_weekly
WITH averages AS (
    SELECT round_even(round(10 * avg(active_households) FILTER (window_flag = 'Steady state'), 8), 0) / 10
               AS avg_active_households_per_week,
           round_even(round(100 * avg(spend_per_hh) FILTER (window_flag = 'Steady state'), 8), 0) / 100
               AS avg_spend_per_hh_per_week,
           count(*) FILTER (week_num <= 16) AS n_rampup_weeks,
           count(*) FILTER (week_num = 102) AS n_truncation_weeks,
           (SELECT round_even(round(100 * avg(yoy_change_pct), 8), 0) / 100 FROM yoy_weekly) AS avg_yoy_change_pct
    FROM weekly_spend
)
SELECT metric_name, metric_value
FROM (SELECT COLUMNS(*)::DECIMAL(18, 4) FROM steady_weekly_spend POSITIONAL JOIN averages)
UNPIVOT INCLUDE NULLS (metric_value FOR metric_name IN (COLUMNS(*)))
