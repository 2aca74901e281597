-- uses: clipped_lifts
SELECT rfm_segment, campaign_type, count(*) AS n_events, count(DISTINCT household_key) AS n_households,
       quantile_cont(spend, 0.25) AS d_spend_p25,
       median(spend) AS d_spend_median,
       quantile_cont(spend, 0.75) AS d_spend_p75,
       quantile_cont(clipped, 0.25) AS d_spend_pct_p25,
       median(clipped) AS d_spend_pct_median,
       quantile_cont(clipped, 0.75) AS d_spend_pct_p75,
       quantile_cont(trips, 0.25) AS d_trips_p25,
       median(trips) AS d_trips_median,
       quantile_cont(trips, 0.75) AS d_trips_p75
FROM clipped_lifts
WHERE cohort = 'All' AND campaign_type IS NOT NULL
GROUP BY rfm_segment, campaign_type
