-- uses: buyers
SELECT household_key,
       row_number() OVER (ORDER BY days_since_last_purchase DESC, household_key)::INT AS list_rank,
       days_since_last_purchase, lifetime_spend, total_trips, count(*) OVER () AS n_overdue
FROM buyers
JOIN dim_households USING (household_key)
WHERE days_since_last_purchase >= 30
QUALIFY list_rank <= 10
