-- uses: top_categories, recent_transactions
SELECT household_key,
       ARRAY(SELECT coalesce(commodity, '-') FROM top_categories AS child
             WHERE child.household_key = household.household_key ORDER BY category_rank) AS commodity_list,
       ARRAY(SELECT basket_id FROM recent_transactions AS child
             WHERE child.household_key = household.household_key ORDER BY line_rank) AS basket_list,
       ARRAY(SELECT segment_label FROM household_labels AS child
             WHERE child.household_key = household.household_key ORDER BY segment_label) AS label_list
FROM dim_households AS household
