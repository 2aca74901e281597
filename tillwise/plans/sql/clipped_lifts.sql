-- uses: campaign_windows, rfm_segments
WITH cohorts AS (
    SELECT *, unnest(CASE WHEN rfm_segment = 'Other' THEN ['All', 'Other'] ELSE ['All'] END) AS cohort
    FROM campaign_windows
    JOIN rfm_segments USING (household_key)
    WHERE pre_spend >= 1
)
SELECT cohort, rfm_segment, campaign_type, household_key, d_spend::DOUBLE AS spend, d_trips::DOUBLE AS trips,
       least(greatest(d_spend_pct, quantile_cont(d_spend_pct, 0.01) OVER own), quantile_cont(d_spend_pct, 0.99) OVER own)
           AS clipped
FROM cohorts
WINDOW own AS (PARTITION BY cohort)
