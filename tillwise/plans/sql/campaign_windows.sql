-- uses: campaign_participation, purchase_lines
WITH paired AS (
    SELECT *, day BETWEEN start_day - 28 AND start_day - 1 AS is_before, day BETWEEN start_day AND end_day AS is_during
    FROM campaign_participation
    JOIN purchase_lines USING (household_key)
)
SELECT household_key, campaign_id, campaign_type,
       count(DISTINCT basket_id) FILTER (is_before) AS pre_trips,
       count(DISTINCT basket_id) FILTER (is_during) AS dur_trips,
       coalesce(sum(amount) FILTER (is_before), 0)::DECIMAL(18, 2) AS pre_spend,
       coalesce(sum(amount) FILTER (is_during), 0)::DECIMAL(18, 2) AS dur_spend,
       (dur_spend - pre_spend)::DECIMAL(18, 2) AS d_spend,
       dur_trips - pre_trips AS d_trips,
       CASE WHEN pre_spend > 0 THEN 100 * d_spend / pre_spend END AS d_spend_pct
FROM paired
GROUP BY household_key, campaign_id, campaign_type
HAVING pre_trips >= 1
