-- uses: tiered_lines, macro_weekly_load
WITH weeks AS (
    SELECT week_num, year(sale_date)::INT AS year, min(sale_date) AS week_start_date, ppd_index,
           round((100 * sum(budget) / nullif(sum(amount), 0))::DECIMAL(38, 11), 2)::DOUBLE AS budget_share_pct,
           round((100 * sum(premium) / nullif(sum(amount), 0))::DECIMAL(38, 11), 2)::DOUBLE AS premium_share_pct
    FROM tiered_lines
    JOIN macro_weekly_load USING (week_num)
    WHERE method = 'units'
    GROUP BY week_num, year(sale_date), ppd_index
)
SELECT *, nullif(corr(ppd_index, budget_share_pct) OVER (), 'NaN') AS ppd_budget_corr
FROM weeks
