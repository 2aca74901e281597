-- uses: clean_redemptions, clean_coupons, clean_campaigns
SELECT household_key, day, coupon_upc, campaign_id, product_id, campaign_type,
       start_day AS campaign_start, end_day AS campaign_end, department, commodity
FROM clean_redemptions
JOIN clean_campaigns USING (campaign_id)
LEFT JOIN clean_coupons USING (campaign_id, coupon_upc)
LEFT JOIN dim_products USING (product_id)
