-- uses: clean_campaigns, campaign_participation, purchase_lines, rfm_segments
WITH paired AS (
    SELECT *, day BETWEEN start_day - 28 AND start_day - 1 AS is_before, day BETWEEN start_day AND end_day AS is_during
    FROM clean_campaigns, purchase_lines
    WHERE household_key IN (SELECT household_key FROM dim_households)
), changes AS (
    SELECT household_key, campaign_id, campaign_type,
           coalesce(sum(amount) FILTER (is_during), 0) - coalesce(sum(amount) FILTER (is_before), 0) AS d_spend,
           count(DISTINCT basket_id) FILTER (is_during) - count(DISTINCT basket_id) FILTER (is_before) AS d_trips
    FROM paired
    GROUP BY household_key, campaign_id, campaign_type
    HAVING bool_or(is_before)
), arms AS (
    SELECT changes.*, rfm_segment, sent.household_key IS NOT NULL AS is_treated
    FROM changes
    JOIN rfm_segments USING (household_key)
    LEFT JOIN campaign_participation AS sent USING (household_key, campaign_id)
), cells AS (
    SELECT campaign_id, rfm_segment, campaign_type,
           count(*) FILTER (is_treated) AS n_treated,
           count(*) FILTER (NOT is_treated) AS n_control,
           avg(d_spend) FILTER (is_treated) AS treated_d_spend,
           avg(d_spend) FILTER (NOT is_treated) AS control_d_spend,
           CASE WHEN least(n_treated, n_control) >= 10 THEN treated_d_spend - control_d_spend END AS spend_effect,
           CASE WHEN least(n_treated, n_control) >= 10
                THEN avg(d_trips) FILTER (is_treated) - avg(d_trips) FILTER (NOT is_treated)
           END AS trips_effect,
           CASE WHEN least(n_treated, n_control) >= 10
                THEN sqrt(var_samp(d_spend) FILTER (is_treated) / n_treated
                          + var_samp(d_spend) FILTER (NOT is_treated) / n_control)
           END AS spend_std_err
    FROM arms
    GROUP BY campaign_id, rfm_segment, campaign_type
    HAVING n_treated > 0
)
SELECT *, sum(spend_effect * n_treated) OVER campaign
          / sum(n_treated) FILTER (spend_effect IS NOT NULL) OVER campaign AS campaign_spend_effect
FROM cells
WINDOW campaign AS (PARTITION BY campaign_id)
