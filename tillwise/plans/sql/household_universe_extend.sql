WITH everyone AS (
    SELECT household_key FROM dim_households
    UNION
    SELECT household_key FROM coupon_redempt WHERE household_key IS NOT NULL
)
SELECT household_key,
       household_key NOT IN (SELECT household_key FROM dim_households) AS is_added,
       count(DISTINCT campaign) AS n_campaigns
FROM everyone
LEFT JOIN campaign_table USING (household_key)
GROUP BY household_key
