-- uses: calendar_days, macro_weekly_load, weather_daily_load
SELECT day_int AS day, ppd_index, food_inflation, apparel_inflation,
       temp_max_f, rain_flag, extreme_heat_flag, extreme_cold_flag
FROM calendar_days
LEFT JOIN macro_weekly_load USING (week_num)
LEFT JOIN weather_daily_load USING (calendar_date)
