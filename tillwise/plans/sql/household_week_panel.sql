-- uses: tiered_lines, macro_weekly_load, demographic_groups
WITH weeks AS (
    SELECT household_key, week_num, year(sale_date)::INT AS year, month(sale_date)::INT AS month,
           sum(budget)::DECIMAL(18, 2) AS budget_spend, sum(low_mid)::DECIMAL(18, 2) AS low_mid_spend,
           sum(high_mid)::DECIMAL(18, 2) AS high_mid_spend, sum(premium)::DECIMAL(18, 2) AS premium_spend,
           sum(amount)::DECIMAL(18, 2) AS total_spend,
           budget_spend / total_spend AS budget_share, premium_spend / total_spend AS premium_share
    FROM tiered_lines
    WHERE method = 'lines' AND household_key IS NOT NULL
    GROUP BY household_key, week_num, year, month
    HAVING total_spend <> 0
), described AS (
    SELECT weeks.*, ppd_index, coalesce(c3_group, 'Unknown') AS c3_group,
           CASE WHEN ppd_index IS NOT NULL AND demographic_groups.c3_group IS NOT NULL THEN year END AS usable_year
    FROM weeks
    LEFT JOIN macro_weekly_load USING (week_num, year)
    LEFT JOIN demographic_groups USING (household_key)
)
SELECT * EXCLUDE (usable_year), 52 * (usable_year - min(usable_year) OVER ()) + week_num AS week_trend
FROM described
