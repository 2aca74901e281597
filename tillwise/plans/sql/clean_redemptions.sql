-- uses: read_redemptions
SELECT DISTINCT *
FROM read_redemptions
WHERE coupon_upc IS NOT NULL
  AND day IS NOT NULL
  AND campaign_id IN (SELECT campaign FROM campaign_desc)
  AND household_key IN (SELECT household_key FROM dim_households)
