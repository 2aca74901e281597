-- uses: promoted_buyers
WITH discounts AS (
    SELECT household_key, coalesce(sum(coupon_disc + coupon_match_disc), 0) AS coupon_value,
           coalesce(sum(retail_disc), 0) AS retail_value
    FROM fact_transactions
    GROUP BY household_key
)
SELECT rfm_segment, count(*) AS n_households,
       count(*) FILTER (exposed) AS n_exposed,
       count(*) FILTER (redeemed) AS n_redeemers,
       count(*) FILTER (coupon_value > 0) AS n_discount_users,
       count(*) FILTER (coupon_value <> 0) AS n_discount_users_any_sign,
       100 * n_exposed / n_households AS exposure_pct,
       100 * n_redeemers / n_households AS redeemer_pct,
       100 * n_discount_users / n_households AS discount_pct,
       avg(coupon_value) AS avg_coupon_value, avg(retail_value) AS avg_retail_disc,
       avg(lifetime_spend) AS avg_spend, avg(total_trips) AS avg_trips, avg(avg_basket_value) AS avg_basket
FROM promoted_buyers
JOIN discounts USING (household_key)
GROUP BY rfm_segment
