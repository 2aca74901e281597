-- uses: weekly_spend
SELECT count(*) AS n_steady_state_weeks,
       min(total_spend) AS min_weekly_spend_steady_state,
       max(total_spend) AS max_weekly_spend_steady_state,
       (round_even(sum(total_spend * 100) / count(*), 0) / 100)::DECIMAL(18, 2) AS avg_weekly_spend_steady_state,
       (round_even(median(total_spend * 100), 0) / 100)::DECIMAL(18, 2) AS median_weekly_spend_steady_state,
       stddev_samp(total_spend)::DECIMAL(18, 2) AS stddev_weekly_spend_steady_state
FROM weekly_spend
WHERE window_flag = 'Steady state'
