SELECT household_key,
       row_number() OVER (
           PARTITION BY household_key ORDER BY day DESC NULLS LAST, basket_id DESC, transaction_id DESC
       )::INT AS line_rank,
       transaction_id, basket_id, day, quantity, sales_value, retail_disc, coupon_disc, store_id
FROM fact_transactions
WHERE household_key IS NOT NULL
QUALIFY line_rank <= 10
