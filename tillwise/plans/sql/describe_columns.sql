-- uses: purchase_lines, weather_daily_load, macro_weekly_load
WITH measures AS (
    SELECT quantity, sales_value, retail_disc, coupon_disc, coupon_match_disc FROM fact_transactions
    UNION ALL BY NAME
    SELECT temp_max_f, precip_mm, rain_flag, extreme_heat_flag, extreme_cold_flag FROM weather_daily_load
    UNION ALL BY NAME
    SELECT ppd_index FROM macro_weekly_load
    UNION ALL BY NAME
    SELECT count(DISTINCT week_num) AS weeks_per_household
    FROM purchase_lines WHERE household_key IS NOT NULL AND day BETWEEN 113 AND 707 GROUP BY household_key
)
SELECT column_name, count(reading) AS n_values, fsum(reading) AS total, favg(reading) AS mean,
       stddev_samp(reading) AS stddev, min(reading) AS min_value, quantile_cont(reading, 0.25) AS p25,
       median(reading) AS median, quantile_cont(reading, 0.75) AS p75, max(reading) AS max_value
FROM (SELECT COLUMNS(*)::DOUBLE FROM measures)
UNPIVOT INCLUDE NULLS (reading FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
