-- uses: purchase_lines
WITH weeks AS (
    SELECT weekofyear(sale_date)::INT AS week_of_year, year(sale_date) AS year,
           sum(amount)::DECIMAL(18, 2) AS spend, count(DISTINCT household_key) AS households
    FROM purchase_lines
    WHERE day BETWEEN 113 AND 707
    GROUP BY week_of_year, year
)
SELECT week_of_year,
       earlier.spend AS spend_2023, later.spend AS spend_2024,
       earlier.households AS households_2023, later.households AS households_2024,
       round_even(round(1000 * (spend_2024 - spend_2023) / nullif(spend_2023, 0), 9), 0) / 10 AS yoy_change_pct,
       avg(100 * (spend_2024 - spend_2023) / nullif(spend_2023, 0)) OVER () AS avg_matched_change_pct
FROM (SELECT * FROM weeks WHERE year = 2023) AS earlier
FULL JOIN (SELECT * FROM weeks WHERE year = 2024) AS later USING (week_of_year)
