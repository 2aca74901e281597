-- uses: buyers, redemption_fact
SELECT household_key, lifetime_spend, total_trips, distinct_days, avg_basket_value, avg_inter_purchase_days,
       days_since_last_purchase,
       round((coalesce(n_rows, 0) / total_trips)::DECIMAL(38, 10), 4)::DOUBLE AS coupon_redemption_rate
FROM buyers
LEFT JOIN (SELECT household_key, count(*) AS n_rows FROM redemption_fact GROUP BY household_key) USING (household_key)
