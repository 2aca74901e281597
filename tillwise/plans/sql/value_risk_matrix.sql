-- uses: segmented_buyers
SELECT clv_tier,
       CASE WHEN days_since_last_purchase >= 30 THEN 'At Risk' ELSE 'Active' END AS risk_status,
       count(*) AS n_households,
       round(avg(lifetime_spend)::DECIMAL(38, 9))::DOUBLE AS avg_lifetime_spend,
       round(avg(total_trips)::DECIMAL(38, 9), 1)::DOUBLE AS avg_trips,
       round(avg(avg_basket_value)::DECIMAL(38, 9), 2)::DECIMAL(18, 2) AS avg_basket,
       round(avg(days_since_last_purchase)::DECIMAL(38, 9), 1)::DOUBLE AS avg_days_absent
FROM segmented_buyers
GROUP BY clv_tier, risk_status
