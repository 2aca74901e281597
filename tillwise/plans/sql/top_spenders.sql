-- uses: buyers, favourite_commodities
SELECT household_key, row_number() OVER (ORDER BY lifetime_spend DESC, household_key)::INT AS list_rank,
       lifetime_spend, total_trips, avg_basket_value, top_commodity
FROM buyers
JOIN favourite_commodities USING (household_key)
WHERE lifetime_spend > 0
QUALIFY list_rank <= 10
