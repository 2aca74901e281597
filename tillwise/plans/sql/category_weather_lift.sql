-- uses: purchase_lines, weather_daily_load
WITH sales AS (
    SELECT weather_condition, department, count(*) AS line_count, sum(coalesce(quantity, 0))::BIGINT AS total_units,
           sum(amount)::DECIMAL(18, 2) AS total_sales, count(DISTINCT basket_id) AS baskets
    FROM purchase_lines
    JOIN weather_daily_load USING (day)
    JOIN dim_products USING (product_id)
    WHERE department IS NOT NULL
    GROUP BY weather_condition, department
), lifts AS (
    SELECT sales.*, 100 * (sales.total_sales - usual.total_sales) / nullif(usual.total_sales, 0) AS sales_lift_pct
    FROM sales
    LEFT JOIN sales AS usual
           ON usual.department = sales.department
          AND usual.weather_condition = 'Normal' AND sales.weather_condition <> 'Normal'
)
SELECT *,
       CASE WHEN sales_lift_pct IS NOT NULL
            THEN row_number() OVER (PARTITION BY weather_condition ORDER BY sales_lift_pct DESC NULLS LAST, department)
       END::INT AS lift_rank
FROM lifts
