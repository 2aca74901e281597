-- uses: segmented_buyers, campaign_counts, favourite_commodities
WITH candidates AS (
    SELECT *, unnest(CASE WHEN rfm_segment = 'Other' THEN ['All', 'Other'] ELSE ['All'] END) AS cohort
    FROM segmented_buyers
    JOIN campaign_counts USING (household_key)
    JOIN favourite_commodities USING (household_key)
    WHERE days_since_last_purchase >= 30 AND lifetime_spend >= 3000
)
SELECT cohort, household_key,
       row_number() OVER (PARTITION BY cohort ORDER BY lifetime_spend DESC, household_key)::INT AS list_rank,
       rfm_segment, lifetime_spend, days_since_last_purchase, total_trips, avg_basket_value, n_campaigns, top_commodity,
       count(*) OVER (PARTITION BY cohort) AS n_matching
FROM candidates
QUALIFY list_rank <= CASE cohort WHEN 'All' THEN 20 ELSE 10 END
