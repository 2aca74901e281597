-- uses: segmented_buyers, campaign_participation, clean_redemptions
SELECT *,
       household_key IN (SELECT household_key FROM campaign_participation) AS exposed,
       household_key IN (SELECT household_key FROM clean_redemptions) AS redeemed
FROM segmented_buyers
