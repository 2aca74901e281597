-- uses: buyers
WITH ranked AS (
    SELECT household_key, days_since_last_purchase, total_trips, lifetime_spend,
           greatest(count(*) OVER () - 1, 1) AS steps,
           row_number() OVER (ORDER BY days_since_last_purchase, household_key) - 1 AS by_absence,
           row_number() OVER (ORDER BY total_trips, household_key) - 1 AS by_trips,
           row_number() OVER (ORDER BY lifetime_spend, household_key) - 1 AS by_spend
    FROM buyers
)
SELECT household_key, days_since_last_purchase, total_trips, lifetime_spend,
       6 - greatest(1, ceil(5 * by_absence / steps))::INT AS r_score,
       greatest(1, ceil(5 * by_trips / steps))::INT AS f_score,
       greatest(1, ceil(5 * by_spend / steps))::INT AS m_score,
       concat(r_score, f_score, m_score) AS rfm_code,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 4 THEN 'Loyal'
            WHEN r_score >= 3 AND f_score >= 2 AND m_score >= 3 THEN 'Potential'
            WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
            WHEN r_score >= 4 AND f_score <= 2 THEN 'New'
            ELSE 'Other'
       END AS rfm_segment
FROM ranked
