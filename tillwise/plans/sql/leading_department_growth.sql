-- uses: steady_product_lines
SELECT department,
       sum(amount * (day <= 365)::INT)::DECIMAL(18, 2) AS revenue_2023,
       sum(amount * (day > 365)::INT)::DECIMAL(18, 2) AS revenue_2024,
       round((100 * (revenue_2024 - revenue_2023) / nullif(revenue_2023, 0))::DECIMAL(38, 10), 1)::DOUBLE AS yoy_growth_pct,
       dense_rank() OVER (ORDER BY sum(amount) DESC)::INT AS revenue_rank
FROM steady_product_lines
WHERE department IS NOT NULL
GROUP BY department
ORDER BY revenue_rank, department
LIMIT 15
