-- uses: clean_campaigns
SELECT DISTINCT household_key, campaign_id, campaign_type, start_day, end_day,
       end_day - start_day + 1 AS campaign_duration_days
FROM campaign_table
JOIN clean_campaigns ON campaign = campaign_id
JOIN dim_households USING (household_key)
