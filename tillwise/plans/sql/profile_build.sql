-- uses: profile_lists, household_metrics, household_store, campaign_participation
SELECT household_key,
       'HH_' || household_key AS profile_id,
       classification_3,
       coalesce(lifetime_spend, 0) AS lifetime_spend,
       coalesce(avg_basket_value, 0) AS avg_basket_value,
       coalesce(total_trips, 0) AS total_trips,
       coalesce(avg_inter_purchase_days, 0) AS avg_inter_purchase_days,
       coalesce(days_since_last_purchase, 0) AS days_since_last_purchase,
       coalesce(coupon_redemption_rate, 0) AS coupon_redemption_rate,
       store_id,
       coalesce(array_to_string(commodity_list, '|'), '') AS commodities,
       coalesce(array_to_string(basket_list, '|'), '') AS recent_baskets,
       coalesce(sent, '') AS campaigns,
       coalesce(array_to_string(label_list, '|'), '') AS segments
FROM profile_lists
JOIN household_store USING (household_key)
LEFT JOIN dim_demographics USING (household_key)
LEFT JOIN household_metrics USING (household_key)
LEFT JOIN (SELECT household_key, string_agg(campaign_id, '|' ORDER BY campaign_id) AS sent
           FROM campaign_participation GROUP BY household_key) USING (household_key)
