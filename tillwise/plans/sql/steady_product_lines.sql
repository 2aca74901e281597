-- uses: purchase_lines
SELECT purchase_lines.*, department, commodity
FROM purchase_lines
JOIN dim_products USING (product_id)
WHERE day BETWEEN 113 AND 707
