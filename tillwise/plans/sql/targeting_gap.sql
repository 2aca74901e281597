-- uses: rfm_segments, campaign_counts
SELECT CASE rfm_segment WHEN 'Other' THEN 'Other' ELSE 'Non-Other' END AS segment_group,
       count(*) AS n_households,
       100 * avg((n_campaigns >= 1)::INT) AS pct_any_campaign,
       100 * avg((n_campaigns >= 5)::INT) AS pct_5plus,
       avg(n_campaigns) AS avg_campaigns,
       median(n_campaigns) AS median_campaigns
FROM rfm_segments
JOIN campaign_counts USING (household_key)
GROUP BY segment_group
