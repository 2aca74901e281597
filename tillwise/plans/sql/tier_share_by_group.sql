-- uses: tiered_lines, macro_weekly_load, demographic_groups
SELECT ['Low PPD (< 2)', 'Mid PPD (2-4)', 'High PPD (4+)'][1 + (ppd_index >= 2)::INT + (ppd_index >= 4)::INT] AS ppd_bucket,
       c3_group,
       count(DISTINCT household_key) AS n_households,
       round((100 * sum(budget) / nullif(sum(amount), 0))::DECIMAL(38, 11), 2)::DOUBLE AS budget_share_pct,
       round((100 * sum(premium) / nullif(sum(amount), 0))::DECIMAL(38, 11), 2)::DOUBLE AS premium_share_pct
FROM tiered_lines
JOIN macro_weekly_load USING (week_num)
JOIN demographic_groups USING (household_key)
WHERE method = 'units'
GROUP BY ppd_bucket, c3_group
