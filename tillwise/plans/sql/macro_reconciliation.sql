-- uses: macro_weekly_load, price_rises
WITH stored AS (
    SELECT year, month, avg(ppd_index) AS ppd, avg(food_inflation) AS food, avg(apparel_inflation) AS apparel
    FROM macro_weekly_load
    GROUP BY year, month
), differences AS (
    SELECT year, month,
           max(ppd - rise) FILTER (feed = 'cpi_all') AS ppd_diff,
           max(food - rise) FILTER (feed = 'cpi_food') AS food_diff,
           max(apparel - rise) FILTER (feed = 'cpi_apparel') AS apparel_diff
    FROM stored
    JOIN price_rises ON origin = 'fallback' AND ym = printf('%04d-%02d', year, month)
    GROUP BY year, month
)
SELECT *,
       avg(abs(ppd_diff)) OVER () AS ppd_mean_abs_diff,
       avg(abs(food_diff)) OVER () AS food_mean_abs_diff,
       avg(abs(apparel_diff)) OVER () AS apparel_mean_abs_diff
FROM differences
