-- uses: campaign_windows, rfm_segments
SELECT rfm_segment, campaign_type, count(*) AS n_events, avg(d_spend) AS avg_spend_lift
FROM campaign_windows
JOIN rfm_segments USING (household_key)
WHERE pre_spend > 0 AND campaign_type IS NOT NULL
GROUP BY rfm_segment, campaign_type
