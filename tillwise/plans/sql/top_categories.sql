-- uses: purchase_lines
WITH categories AS (
    SELECT household_key, department, commodity, sum(amount)::DECIMAL(18, 2) AS spend
    FROM purchase_lines
    JOIN dim_products USING (product_id)
    WHERE household_key IS NOT NULL
    GROUP BY household_key, department, commodity
)
SELECT household_key,
       row_number() OVER (household ORDER BY spend DESC, department NULLS LAST, commodity NULLS LAST)::INT
           AS category_rank,
       department, commodity, spend,
       round((spend / nullif(sum(spend) OVER household, 0))::DECIMAL(38, 13), 4)::DOUBLE AS spend_share
FROM categories
WINDOW household AS (PARTITION BY household_key)
QUALIFY category_rank <= 5
