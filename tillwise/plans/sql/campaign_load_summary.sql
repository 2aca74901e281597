-- uses: clean_campaigns, campaign_participation, clean_coupons, clean_redemptions
WITH types AS (
    SELECT campaign_type, count(*) AS n_campaigns, min(start_day) AS first_start_day, max(end_day) AS last_end_day,
           list(campaign_id) AS ids
    FROM clean_campaigns
    GROUP BY campaign_type
)
SELECT * EXCLUDE (ids),
       (SELECT count(DISTINCT campaign_id) FROM campaign_participation WHERE campaign_id IN ids) AS n_campaigns_sent,
       (SELECT count(DISTINCT household_key) FROM campaign_participation WHERE campaign_id IN ids) AS n_households,
       (SELECT count(DISTINCT coupon_upc) FROM clean_coupons WHERE campaign_id IN ids) AS n_coupons,
       (SELECT count(DISTINCT product_id) FROM clean_coupons WHERE campaign_id IN ids) AS n_products,
       (SELECT count(DISTINCT household_key) FROM clean_redemptions WHERE campaign_id IN ids) AS n_redeemers,
       (SELECT count(*) FROM clean_redemptions WHERE campaign_id IN ids) AS n_redemptions,
       100 * (SELECT count(DISTINCT household_key) FROM campaign_participation)
           / nullif((SELECT count(*) FROM dim_households), 0) AS exposure_pct
FROM types
