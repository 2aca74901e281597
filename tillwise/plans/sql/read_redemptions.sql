SELECT household_key,
       day,
       try_cast(regexp_extract(coupon_upc, '^ *([0-9]{1,18})(\.[0-9]+)? *$', 1) AS BIGINT) AS coupon_upc,
       campaign AS campaign_id
FROM coupon_redempt
