-- uses: campaign_windows
SELECT campaign_type,
       count(*) AS n_events,
       round(avg(pre_spend)::DECIMAL(38, 9), 2)::DECIMAL(18, 2) AS avg_pre_spend,
       round(avg(dur_spend)::DECIMAL(38, 9), 2)::DECIMAL(18, 2) AS avg_dur_spend,
       round(avg(d_spend)::DECIMAL(38, 9), 2)::DECIMAL(18, 2) AS avg_spend_lift,
       round(avg(d_spend_pct)::DECIMAL(38, 9), 1)::DOUBLE AS avg_pct_lift,
       round(avg(d_trips)::DECIMAL(38, 9), 1)::DOUBLE AS avg_trip_lift
FROM campaign_windows
GROUP BY campaign_type
