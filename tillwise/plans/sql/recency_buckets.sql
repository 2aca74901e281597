-- uses: buyers
WITH everyone AS (
    SELECT coalesce(days_since_last_purchase, 0) AS absence, coalesce(lifetime_spend, 0) AS spend,
           coalesce(total_trips, 0) AS trips
    FROM dim_households
    LEFT JOIN buyers USING (household_key)
)
SELECT CASE WHEN absence <= 6 THEN '0-6 days'
            WHEN absence <= 13 THEN '7-13 days'
            WHEN absence <= 29 THEN '14-29 days'
            WHEN absence <= 59 THEN '30-59 days'
            WHEN absence <= 89 THEN '60-89 days'
            WHEN absence <= 9998 THEN '90+ days'
            ELSE 'Unknown'
       END AS recency_bucket,
       count(*) AS n_households, avg(spend) AS avg_spend, avg(trips) AS avg_trips,
       sum(spend)::DECIMAL(18, 2) AS total_spend,
       coalesce(100 * sum(spend) / nullif(sum(sum(spend)) OVER (), 0), 0) AS revenue_pct
FROM everyone
GROUP BY recency_bucket
