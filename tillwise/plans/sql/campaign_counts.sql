-- uses: campaign_participation
SELECT household_key, count(campaign_id) AS n_campaigns
FROM dim_households
LEFT JOIN campaign_participation USING (household_key)
GROUP BY household_key
