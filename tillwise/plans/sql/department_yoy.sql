-- uses: steady_product_lines
SELECT coalesce(department, 'UNKNOWN') AS department,
       (sum(amount) FILTER (day <= 365))::DECIMAL(18, 2) AS revenue_2023,
       (sum(amount) FILTER (day > 365))::DECIMAL(18, 2) AS revenue_2024,
       round((100 * (revenue_2024 - revenue_2023) / nullif(revenue_2023, 0))::DECIMAL(38, 10), 1)::DOUBLE AS yoy_growth_pct,
       rank() OVER (ORDER BY sum(amount) DESC)::INT AS revenue_rank,
       sum(amount) > 50000 AND revenue_rank <= 15 AS is_major
FROM steady_product_lines
GROUP BY 1
