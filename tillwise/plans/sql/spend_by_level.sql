-- uses: buyer_levels
WITH levels AS (
    SELECT attribute, level_value, count(*) AS n_households,
           round(avg(lifetime_spend)::DECIMAL(38, 8), 2)::DECIMAL(18, 2) AS avg_lifetime_spend,
           round(median(lifetime_spend::DECIMAL(19, 3)), 2)::DECIMAL(18, 2) AS median_spend,
           min(lifetime_spend) AS min_spend, max(lifetime_spend) AS max_spend, sum(lifetime_spend) AS spend
    FROM buyer_levels
    GROUP BY attribute, level_value
)
SELECT * EXCLUDE (spend),
       round((100 * spend / nullif(sum(spend) OVER (PARTITION BY attribute), 0))::DECIMAL(38, 11), 1)::DOUBLE
           AS pct_of_total_spend,
       row_number() OVER ranking::INT AS level_rank,
       (avg_lifetime_spend - lead(avg_lifetime_spend) OVER ranking)::DECIMAL(18, 2) AS premium_over_next
FROM levels
WINDOW ranking AS (PARTITION BY attribute ORDER BY avg_lifetime_spend DESC, level_value)
