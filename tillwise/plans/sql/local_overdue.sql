-- uses: households_within_radius, buyers, favourite_commodities
SELECT household_key, row_number() OVER (ORDER BY distance_metres, household_key)::INT AS list_rank,
       store_id, distance_miles, days_since_last_purchase, lifetime_spend, top_commodity, count(*) OVER () AS n_matching
FROM households_within_radius
JOIN buyers USING (household_key)
JOIN favourite_commodities USING (household_key)
WHERE days_since_last_purchase >= 20 AND lifetime_spend > 500
QUALIFY list_rank <= 10
