-- uses: purchase_lines
WITH totals AS (
    SELECT department, sum(amount) AS revenue, nullif(sum(sum(amount)) OVER (), 0) AS everything
    FROM purchase_lines
    JOIN dim_products USING (product_id)
    WHERE department IS NOT NULL
    GROUP BY department
), shares AS (
    SELECT department, revenue::DECIMAL(18, 2) AS total_revenue, row_number() OVER ranking::INT AS revenue_rank,
           round((100 * revenue / everything)::DECIMAL(38, 11), 2)::DOUBLE AS revenue_share_pct,
           round((100 * sum(revenue) OVER ranking / everything)::DECIMAL(38, 11), 1)::DOUBLE AS cumulative_share_pct
    FROM totals
    WINDOW ranking AS (ORDER BY revenue DESC, department)
)
SELECT *,
       (SELECT arg_max(cumulative_share_pct, revenue_rank) FROM shares WHERE revenue_rank <= 5) AS top_five_share_pct,
       (SELECT min(revenue_rank) FROM shares WHERE cumulative_share_pct >= 85) AS n_depts_to_85pct
FROM shares
