-- uses: buyer_levels
SELECT attribute,
       count(*) AS n_levels,
       round(min(level_mean))::DOUBLE AS min_group_avg,
       round(max(level_mean))::DOUBLE AS max_group_avg,
       round(max(level_mean) - min(level_mean))::DOUBLE AS spend_spread,
       row_number() OVER (ORDER BY spend_spread DESC, attribute)::INT AS signal_rank
FROM (SELECT attribute, avg(lifetime_spend)::DECIMAL(38, 8) AS level_mean FROM buyer_levels GROUP BY attribute, level_value)
GROUP BY attribute
