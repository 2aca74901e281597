-- uses: segmented_buyers
SELECT household_key, clv_tier, lifetime_spend, total_trips, days_since_last_purchase,
       row_number() OVER (ORDER BY lifetime_spend DESC, household_key) AS call_order
FROM segmented_buyers
WHERE clv_tier IN ('High Value', 'Mid Value') AND days_since_last_purchase >= 30
