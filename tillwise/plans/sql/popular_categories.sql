-- uses: top_categories
SELECT row_number() OVER (ORDER BY count(*) DESC, department NULLS LAST, commodity NULLS LAST)::INT AS list_rank,
       department, commodity, count(*) AS household_count, avg(spend_share) AS avg_spend_share
FROM top_categories
JOIN dim_households USING (household_key)
GROUP BY department, commodity
QUALIFY list_rank <= 15
