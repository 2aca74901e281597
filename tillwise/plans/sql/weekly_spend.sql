-- uses: purchase_lines
SELECT week_num,
       min(sale_date) AS week_start_date,
       count(DISTINCT basket_id) AS baskets,
       count(DISTINCT household_key) AS active_households,
       sum(amount)::DECIMAL(18, 2) AS total_spend,
       round((total_spend / nullif(active_households, 0))::DECIMAL(38, 9), 2)::DECIMAL(18, 2) AS spend_per_hh,
       CASE WHEN week_num <= 16 THEN 'Ramp-up (Wks 1-16)'
            WHEN week_num = 102 THEN 'Truncation (Wk 102)'
            ELSE 'Steady state'
       END AS window_flag
FROM purchase_lines
WHERE day BETWEEN 1 AND 711
GROUP BY week_num
