-- uses: clean_campaigns, daily_conditions
SELECT campaign_id,
       end_day - start_day + 1 AS campaign_days,
       coalesce(round(avg(ppd_index)::DECIMAL(38, 11), 4), 0)::DOUBLE AS avg_ppd_during_campaign,
       coalesce(round(avg(temp_max_f)::DECIMAL(38, 9), 1), 70)::DOUBLE AS avg_temp_campaign,
       coalesce(sum(rain_flag), 0)::INT AS rain_days_campaign,
       coalesce(sum(extreme_heat_flag), 0)::INT AS heat_days_campaign,
       coalesce(sum(extreme_cold_flag), 0)::INT AS cold_days_campaign
FROM clean_campaigns
LEFT JOIN daily_conditions ON day BETWEEN start_day AND end_day
GROUP BY campaign_id, campaign_days
