-- uses: purchase_lines
SELECT household_key,
       sum(amount)::DECIMAL(18, 2) AS lifetime_spend,
       count(DISTINCT basket_id) AS total_trips,
       count(DISTINCT day) AS distinct_days,
       min(day) AS first_day,
       max(day) AS last_day,
       round((lifetime_spend / total_trips)::DECIMAL(38, 9), 2)::DECIMAL(18, 2) AS avg_basket_value,
       CASE WHEN distinct_days < 2 THEN 0
            ELSE round(((last_day - first_day) / (distinct_days - 1))::DECIMAL(38, 9), 1)
       END::DOUBLE AS avg_inter_purchase_days,
       coalesce((SELECT max(day) FROM fact_transactions) - last_day, 0) AS days_since_last_purchase
FROM purchase_lines
WHERE household_key IS NOT NULL
GROUP BY household_key
