-- uses: price_rises, price_payloads
SELECT ym,
       max(level) FILTER (feed = 'cpi_all') AS cpi_all,
       max(level) FILTER (feed = 'cpi_food') AS cpi_food,
       max(level) FILTER (feed = 'cpi_core') AS cpi_core,
       max(level) FILTER (feed = 'cpi_apparel') AS cpi_apparel,
       max(rise) FILTER (feed = 'cpi_all') AS ppd_index,
       max(rise) FILTER (feed = 'cpi_food') AS food_inflation,
       max(rise) FILTER (feed = 'cpi_core') AS core_inflation,
       max(rise) FILTER (feed = 'cpi_apparel') AS apparel_inflation
FROM price_rises
WHERE origin = CASE WHEN feed IN (SELECT feed FROM price_payloads WHERE origin = 'api') THEN 'api' ELSE 'fallback' END
GROUP BY ym
