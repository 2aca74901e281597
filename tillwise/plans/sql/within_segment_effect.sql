-- uses: promoted_buyers
WITH cells AS (
    SELECT *, unnest(['Champions', 'Loyal', 'Potential', 'At Risk', 'New', 'Other']) AS rfm_segment
    FROM (VALUES ('exposed', 10), ('redeemed', 20)) AS treatments (treatment, minimum)
), members AS (
    SELECT *, CASE treatment WHEN 'exposed' THEN exposed ELSE redeemed END AS treated,
           least(count(*) FILTER (treated) OVER cell, count(*) FILTER (NOT treated) OVER cell) >= minimum AS enough
    FROM cells
    LEFT JOIN promoted_buyers USING (rfm_segment)
    WINDOW cell AS (PARTITION BY treatment, rfm_segment)
)
SELECT treatment, rfm_segment,
       count(*) FILTER (treated) AS n_treated,
       count(*) FILTER (NOT treated) AS n_untreated,
       avg(lifetime_spend) FILTER (enough AND treated) AS spend_treated,
       avg(lifetime_spend) FILTER (enough AND NOT treated) AS spend_untreated,
       avg(total_trips) FILTER (enough AND treated) AS trips_treated,
       avg(total_trips) FILTER (enough AND NOT treated) AS trips_untreated,
       avg(avg_basket_value) FILTER (enough AND treated) AS basket_treated,
       avg(avg_basket_value) FILTER (enough AND NOT treated) AS basket_untreated,
       100 * (spend_treated - spend_untreated) / nullif(spend_untreated, 0) AS spend_delta_pct,
       100 * (trips_treated - trips_untreated) / nullif(trips_untreated, 0) AS trips_delta_pct,
       100 * (basket_treated - basket_untreated) / nullif(basket_untreated, 0) AS basket_delta_pct
FROM members
GROUP BY treatment, rfm_segment
