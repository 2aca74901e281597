SELECT 'department' AS node_type, department, NULL::VARCHAR AS commodity, NULL::VARCHAR AS sub_commodity,
       count(*) AS n_products
FROM dim_products WHERE department IS NOT NULL GROUP BY department
UNION ALL
SELECT 'commodity', department, commodity, NULL, count(*)
FROM dim_products WHERE commodity IS NOT NULL GROUP BY department, commodity
UNION ALL
SELECT 'sub_commodity', department, commodity, sub_commodity, count(*)
FROM dim_products WHERE sub_commodity IS NOT NULL GROUP BY department, commodity, sub_commodity
