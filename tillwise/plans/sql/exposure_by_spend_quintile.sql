-- uses: buyers, campaign_participation
WITH quintiles AS (
    SELECT spend_quintile, count(*) AS n_households,
           round(min(lifetime_spend))::DOUBLE AS min_spend, round(max(lifetime_spend))::DOUBLE AS max_spend,
           avg(lifetime_spend) AS avg_spend,
           count(*) FILTER (is_exposed) AS n_exposed,
           round((100 * n_exposed / n_households)::DECIMAL(38, 11), 1)::DOUBLE AS exposure_rate_pct
    FROM (SELECT lifetime_spend, ntile(5) OVER (ORDER BY lifetime_spend, household_key)::INT AS spend_quintile,
                 household_key IN (SELECT household_key FROM campaign_participation) AS is_exposed
          FROM buyers)
    GROUP BY spend_quintile
)
SELECT *,
       (SELECT exposure_rate_pct FROM quintiles WHERE spend_quintile = 5)
           / (SELECT nullif(exposure_rate_pct, 0) FROM quintiles WHERE spend_quintile = 1) AS top_bottom_ratio
FROM quintiles
