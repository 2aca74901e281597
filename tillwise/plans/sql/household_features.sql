-- uses: household_metrics, rfm_segments, campaign_participation, trailing_context, filled_demographics
WITH sent AS (
    SELECT household_key, count(campaign_id) AS n_campaigns, count(DISTINCT campaign_type) AS n_campaign_types,
           (count(*) FILTER (campaign_type = 'TypeA') > 0)::INT AS has_typea,
           (count(*) FILTER (campaign_type = 'TypeB') > 0)::INT AS has_typeb,
           (count(*) FILTER (campaign_type = 'TypeC') > 0)::INT AS has_typec
    FROM household_metrics
    LEFT JOIN campaign_participation USING (household_key)
    GROUP BY household_key
), redeemed AS (
    SELECT household_key, count(campaign_id) AS n_redemptions, (n_redemptions > 0)::INT AS has_redeemed
    FROM household_metrics
    LEFT JOIN redemption_fact USING (household_key)
    GROUP BY household_key
), coded AS (
    SELECT household_key, list(code ORDER BY attribute) AS codes FROM filled_demographics GROUP BY household_key
)
SELECT household_key, lifetime_spend, avg_basket_value, total_trips, distinct_days, days_since_last_purchase,
       coupon_redemption_rate,
       CASE WHEN distinct_days >= 2 THEN avg_inter_purchase_days END AS avg_inter_purchase_days,
       r_score, f_score, m_score,
       sent.* EXCLUDE (household_key), redeemed.* EXCLUDE (household_key), trailing_context.* EXCLUDE (household_key),
       codes[1] AS classification_1, codes[2] AS classification_2, codes[3] AS classification_3,
       codes[4] AS classification_4, codes[5] AS classification_5, codes[6] AS classification_6,
       codes[7] AS classification_7,
       (days_since_last_purchase >= 30)::INT AS churn
FROM household_metrics
JOIN (SELECT household_key, r_score, f_score, m_score FROM rfm_segments) USING (household_key)
JOIN sent USING (household_key)
JOIN redeemed USING (household_key)
JOIN trailing_context USING (household_key)
JOIN coded USING (household_key)
