-- uses: buyers
SELECT classification_3, classification_2, count(*) AS n_households,
       round(avg(lifetime_spend)::DECIMAL(38, 8), 2)::DECIMAL(18, 2) AS avg_lifetime_spend
FROM buyers
JOIN dim_demographics USING (household_key)
GROUP BY classification_3, classification_2
