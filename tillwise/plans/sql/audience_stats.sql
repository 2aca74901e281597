-- uses: segmented_buyers, households_within_radius
WITH registered AS (
    SELECT *, days_since_last_purchase AS absence,
           household_key IN (SELECT household_key FROM households_within_radius) AS is_local,
           median(lifetime_spend::DECIMAL(19, 3)) OVER () AS median_spend
    FROM segmented_buyers
    JOIN dim_households USING (household_key)
), members AS (
    SELECT *,
           CASE WHEN rfm_segment = 'At Risk' AND is_local AND absence >= 30 THEN 'Win-back'
                WHEN rfm_segment = 'Champions' AND is_local AND lifetime_spend >= median_spend THEN 'Loyalty Reward'
                WHEN rfm_segment = 'Potential' AND absence <= 14 AND avg_basket_value < 20 THEN 'Basket Upsell'
                WHEN rfm_segment = 'Loyal' AND absence >= 14 THEN 'Lapsed Loyal'
           END AS audience
    FROM registered
)
SELECT audience, count(household_key) AS n_households, avg(lifetime_spend) AS avg_spend,
       avg(absence) AS avg_days_absent, avg(total_trips) AS avg_trips
FROM unnest(['Win-back', 'Loyalty Reward', 'Basket Upsell', 'Lapsed Loyal']) AS names (audience)
LEFT JOIN members USING (audience)
GROUP BY audience
