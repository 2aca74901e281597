-- uses: calendar_days, price_series_load
WITH daily AS (
    SELECT day_int, week_num, year, month, arg_max(COLUMNS('ppd_index|.*_inflation'), ym)
    FROM calendar_days
    LEFT JOIN price_series_load ON ym BETWEEN '2023-01' AND strftime(calendar_date, '%Y-%m')
    GROUP BY day_int, week_num, year, month
)
SELECT week_num, arg_min(year, day_int) AS year, arg_min(month, day_int) AS month,
       round(arg_min(COLUMNS('ppd_index|.*_inflation'), day_int)::DECIMAL(38, 11), 4)::DECIMAL(8, 4)
FROM daily
GROUP BY week_num
HAVING count(daily.ppd_index) > 0
