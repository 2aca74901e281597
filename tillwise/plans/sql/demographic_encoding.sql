-- uses: filled_demographics
SELECT attribute, level_value, code, count(*) AS n_buyers, count(*) FILTER (was_filled) AS n_filled
FROM filled_demographics
GROUP BY attribute, level_value, code
