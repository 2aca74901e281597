-- uses: campaign_windows, campaign_context, segmented_buyers
WITH lifts AS (
    SELECT household_key, campaign_id, campaign_type, d_spend, d_trips,
           round(d_spend_pct::DECIMAL(38, 9), 2)::DOUBLE AS d_spend_pct
    FROM campaign_windows
)
SELECT lifts.*,
       CASE WHEN d_spend_pct IS NOT NULL
            THEN least(greatest(d_spend_pct, (SELECT quantile_cont(d_spend_pct, 0.01) FROM lifts)),
                       (SELECT quantile_cont(d_spend_pct, 0.99) FROM lifts))
       END AS d_spend_pct_w,
       campaign_context.* EXCLUDE (campaign_id), rfm_segment, clv_tier
FROM lifts
JOIN campaign_context USING (campaign_id)
JOIN segmented_buyers USING (household_key)
