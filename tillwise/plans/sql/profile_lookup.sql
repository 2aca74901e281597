-- uses: profile_lists, buyers
WITH short_profiles AS (
    SELECT household_key, classification_3,
           coalesce(lifetime_spend, 0) AS lifetime_spend,
           coalesce(total_trips, 0) AS total_trips,
           coalesce(days_since_last_purchase, 0) AS days_since_last_purchase,
           coalesce(array_to_string(label_list, '|'), '') AS segments,
           coalesce(array_to_string(commodity_list[:3], '|'), '') AS commodities,
           coalesce(array_to_string(basket_list[:3], '|'), '') AS recent_baskets
    FROM profile_lists
    LEFT JOIN dim_demographics USING (household_key)
    LEFT JOIN buyers USING (household_key)
)
SELECT household_key, total_trips IS NOT NULL AS is_found, short_profiles.* EXCLUDE (household_key)
FROM (SELECT DISTINCT household_key FROM scoring_requests WHERE household_key IS NOT NULL)
LEFT JOIN short_profiles USING (household_key)
