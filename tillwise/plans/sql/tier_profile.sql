-- uses: price_tiers
SELECT price_tier, count(*) AS n_commodities, avg(price) AS mean_price, stddev_samp(price) AS stddev_price,
       min(price) AS min_price, quantile_cont(price, 0.25) AS p25_price, median(price) AS median_price,
       quantile_cont(price, 0.75) AS p75_price, max(price) AS max_price,
       CASE price_tier
           WHEN 'Budget' THEN array_to_string(list(commodity ORDER BY price, commodity)[:10], '|')
           WHEN 'Premium' THEN array_to_string(list(commodity ORDER BY price DESC, commodity)[:10], '|')
       END AS extremes
FROM (SELECT *, avg_unit_price AS price FROM price_tiers WHERE method = 'lines')
GROUP BY price_tier
