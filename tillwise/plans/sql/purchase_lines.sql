SELECT *, coalesce(sales_value, 0) AS amount, ceil(day / 7)::INT AS week_num, DATE '2022-12-31' + day AS sale_date
FROM fact_transactions
