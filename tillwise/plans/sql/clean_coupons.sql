-- uses: read_coupons
SELECT DISTINCT *
FROM read_coupons
WHERE coupon_upc IS NOT NULL
  AND campaign_id IN (SELECT campaign FROM campaign_desc)
  AND product_id IN (SELECT product_id FROM dim_products)
