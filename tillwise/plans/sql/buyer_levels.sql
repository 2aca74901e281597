-- uses: buyers
SELECT attribute, level_value, lifetime_spend
FROM (UNPIVOT dim_demographics ON COLUMNS('classification_.') INTO NAME attribute VALUE level_value)
JOIN buyers USING (household_key)
