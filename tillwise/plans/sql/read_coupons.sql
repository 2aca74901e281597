SELECT campaign AS campaign_id,
       try_cast(regexp_extract(coupon_upc, '^ *([0-9]{1,18})(\.[0-9]+)? *$', 1) AS BIGINT) AS coupon_upc,
       product_id
FROM coupon
