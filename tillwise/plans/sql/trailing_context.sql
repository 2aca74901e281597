-- uses: buyers, daily_conditions
WITH recent_days AS (
    SELECT DISTINCT household_key, day, day = last_day AS is_last
    FROM fact_transactions
    JOIN buyers USING (household_key)
    WHERE last_day IS NULL OR day >= last_day - 90
)
SELECT household_key,
       coalesce(max(ppd_index) FILTER (is_last), 0)::DOUBLE AS ppd_at_last_purchase,
       coalesce(max(food_inflation) FILTER (is_last), 0)::DOUBLE AS food_inflation_at_last,
       coalesce(max(apparel_inflation) FILTER (is_last), 0)::DOUBLE AS apparel_inflation_at_last,
       coalesce(round(avg(ppd_index)::DECIMAL(38, 11), 4), 0)::DOUBLE AS avg_ppd_last90d,
       coalesce(round(avg(temp_max_f)::DECIMAL(38, 9), 1), 70)::DOUBLE AS avg_temp_last90d,
       coalesce(sum(rain_flag), 0)::INT AS rain_days_last90d,
       coalesce(sum(extreme_heat_flag), 0)::INT AS heat_days_last90d,
       coalesce(sum(extreme_cold_flag), 0)::INT AS cold_days_last90d
FROM recent_days
LEFT JOIN daily_conditions USING (day)
GROUP BY household_key
