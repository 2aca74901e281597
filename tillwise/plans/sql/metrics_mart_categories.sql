-- uses: department_share, department_wow, department_yoy
WITH ordered AS (
    SELECT department_share.*, yoy_growth_pct, regexp_replace(department, '[ /]', '_', 'g') AS suffix,
           row_number() OVER (ORDER BY department_share.revenue_rank, department) AS place
    FROM department_share
    JOIN department_yoy USING (department)
), metrics (metric_name, amount, metric_label) AS (
    SELECT 'grocery_revenue_share_pct', max(revenue_share_pct), 'GROCERY' FROM ordered WHERE department = 'GROCERY'
    UNION ALL
    SELECT 'top5_dept_cumulative_share_pct', sum(revenue_share_pct), NULL FROM ordered WHERE place <= 5
    UNION ALL
    SELECT 'n_depts_to_reach_85pct', min(revenue_rank), NULL FROM ordered WHERE cumulative_share_pct >= 85
    UNION ALL
    SELECT 'n_departments_total', count(*), NULL FROM ordered
    UNION ALL
    SELECT 'fastest_wow_growth_dept', max(avg_wow_growth_pct), first(department ORDER BY avg_wow_growth_pct DESC, department)
    FROM department_wow WHERE avg_wow_growth_pct IS NOT NULL
    UNION ALL
    SELECT 'dept_revenue_share_' || suffix, arg_max_null(revenue_share_pct, place), arg_max(department, place)
    FROM ordered WHERE place <= 10 GROUP BY suffix
    UNION ALL
    SELECT 'dept_yoy_growth_' || suffix, arg_max(yoy_growth_pct, place), arg_max(department, place)
    FROM ordered WHERE yoy_growth_pct IS NOT NULL GROUP BY suffix
)
SELECT metric_name, amount::DECIMAL(18, 4) AS metric_value, metric_label
FROM metrics
