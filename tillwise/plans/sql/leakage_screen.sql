-- uses: household_features
WITH screened AS (
    SELECT feature, count(reading) AS n_pairs, nullif(corr(reading, churn), 'NaN') AS corr_with_churn
    FROM (SELECT COLUMNS(* EXCLUDE (household_key))::DOUBLE FROM household_features)
    UNPIVOT INCLUDE NULLS (reading FOR feature IN (COLUMNS(* EXCLUDE (churn))))
    GROUP BY feature
)
SELECT *,
       row_number() OVER (ORDER BY round(abs(corr_with_churn), 9) DESC NULLS LAST, feature)::INT AS strength_rank,
       feature IN ('days_since_last_purchase', 'r_score', 'ppd_at_last_purchase', 'avg_ppd_last90d',
                   'food_inflation_at_last', 'apparel_inflation_at_last', 'avg_temp_last90d') AS is_excluded
FROM screened
