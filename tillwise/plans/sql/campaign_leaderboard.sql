-- uses: clipped_lifts
SELECT cohort, campaign_type, count(*) AS n_events, count(DISTINCT household_key) AS n_households,
       quantile_cont(spend, 0.25) AS d_spend_p25,
       median(spend) AS d_spend_median,
       quantile_cont(spend, 0.75) AS d_spend_p75,
       median(clipped) AS d_spend_pct_median,
       median(trips) AS d_trips_median,
       row_number() OVER (PARTITION BY cohort ORDER BY round(d_spend_pct_median, 9) DESC, campaign_type)::INT AS type_rank
FROM clipped_lifts
WHERE campaign_type IS NOT NULL
GROUP BY cohort, campaign_type
