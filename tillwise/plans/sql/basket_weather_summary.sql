-- uses: purchase_lines, weather_daily_load
WITH trips AS (
    SELECT weather_condition, sum(amount)::DOUBLE AS basket_value, sum(coalesce(quantity, 0))::DOUBLE AS units,
           count(DISTINCT product_id) AS products, count(DISTINCT department) AS departments
    FROM purchase_lines
    JOIN weather_daily_load USING (day)
    LEFT JOIN dim_products USING (product_id)
    GROUP BY basket_id, household_key, day, weather_condition
)
SELECT weather_condition, count(*) AS baskets,
       avg(basket_value) AS avg_basket_value, median(basket_value) AS median_basket_value,
       avg(units) AS avg_units, median(units) AS median_units,
       avg(products) AS avg_distinct_products, avg(departments) AS avg_distinct_departments
FROM trips
GROUP BY weather_condition
