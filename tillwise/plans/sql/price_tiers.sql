-- uses: purchase_lines
WITH commodities AS (
    SELECT commodity, count(*) AS n_lines, sum(quantity)::BIGINT AS total_units,
           (sum(amount) / total_units)::DECIMAL(38, 12) AS price
    FROM purchase_lines
    JOIN dim_products USING (product_id)
    WHERE quantity > 0 AND NOT regexp_matches(lower(commodity), 'coupon|misc')
    GROUP BY commodity
), runs AS (
    SELECT 'units' AS method, commodity, n_lines, total_units, round(price, 3)::DOUBLE AS avg_unit_price,
           ntile(4) OVER (ORDER BY price, commodity) AS run
    FROM commodities
    WHERE total_units >= 50
    UNION ALL
    SELECT 'lines', commodity, n_lines, total_units, round(price, 4)::DOUBLE,
           greatest(1, ceil(4 * (row_number() OVER (ORDER BY round(price, 4), commodity) - 1)
                            / greatest(count(*) OVER () - 1, 1)))::BIGINT
    FROM commodities
    WHERE n_lines >= 100
)
SELECT * EXCLUDE (run), ['Budget', 'Low-Mid', 'High-Mid', 'Premium'][run] AS price_tier
FROM runs
