-- uses: purchase_lines
SELECT transaction_id, basket_id, amount,
       CASE WHEN household_key IS NOT NULL AND household_key NOT IN (SELECT household_key FROM dim_households)
                THEN 'unknown_household'
            WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_products) THEN 'unknown_product'
            WHEN store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM dim_stores) THEN 'unknown_store'
            WHEN day NOT BETWEEN 1 AND 711 THEN 'unknown_day'
            ELSE 'loaded'
       END AS outcome
FROM purchase_lines
