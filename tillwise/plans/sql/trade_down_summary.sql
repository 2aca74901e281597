-- uses: household_week_panel
WITH banded AS (
    SELECT *,
           greatest(1, ceil(5 * (row_number() OVER (ORDER BY ppd_index, household_key, week_num, year, month) - 1)
                            / greatest(count(*) OVER () - 1, 1)))::INT AS ppd_quintile
    FROM household_week_panel
    WHERE week_trend IS NOT NULL
)
SELECT ppd_quintile, c3_group, count(*) AS n_rows, min(ppd_index) AS min_ppd, max(ppd_index) AS max_ppd,
       median(budget_share) AS median_budget_share
FROM banded
GROUP BY ppd_quintile, c3_group
