-- uses: steady_product_lines, department_share
WITH weeks AS (
    SELECT department, sum(amount) AS revenue, lag(sum(amount)) OVER (PARTITION BY department ORDER BY week_num) AS previous
    FROM steady_product_lines
    GROUP BY department, week_num
), changes AS (
    SELECT department, CASE WHEN previous > 0 THEN 100 * (revenue - previous) / previous END AS change FROM weeks
)
SELECT department, count(change) AS n_changes,
       round(avg(change)::DECIMAL(38, 10), 3)::DOUBLE AS avg_wow_growth_pct,
       round(stddev_samp(change), 3) AS stddev_wow, revenue_rank, revenue_share_pct
FROM changes
JOIN department_share USING (department)
GROUP BY department, revenue_rank, revenue_share_pct
HAVING count(*) >= 2
