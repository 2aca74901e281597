-- uses: steady_product_lines
WITH totals AS (
    SELECT coalesce(department, 'UNKNOWN') AS department, sum(amount) AS revenue,
           count(DISTINCT household_key) AS n_households, nullif(sum(sum(amount)) OVER (), 0) AS everything,
           nullif((SELECT count(DISTINCT household_key) FROM fact_transactions), 0) AS n_buyers
    FROM steady_product_lines
    GROUP BY 1
)
SELECT department,
       revenue::DECIMAL(18, 2) AS total_revenue,
       round((100 * revenue / everything)::DECIMAL(38, 11), 2)::DOUBLE AS revenue_share_pct,
       round((100 * sum(revenue) OVER (ORDER BY revenue DESC, department) / everything)::DECIMAL(38, 11), 1)::DOUBLE
           AS cumulative_share_pct,
       rank() OVER (ORDER BY revenue DESC)::INT AS revenue_rank,
       n_households,
       round((100 * n_households / n_buyers)::DECIMAL(38, 11), 1)::DOUBLE AS penetration_pct
FROM totals
