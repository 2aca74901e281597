-- uses: top_categories
SELECT household_key, coalesce(commodity, '-') AS top_commodity
FROM dim_households
LEFT JOIN (SELECT * FROM top_categories WHERE category_rank = 1) USING (household_key)
