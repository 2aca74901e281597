-- uses: campaign_counts, segmented_buyers
SELECT coalesce(rfm_segment, 'No activity') AS rfm_segment,
       count(*) AS n_households,
       100 * count(*) / sum(count(*)) OVER () AS pct_of_all,
       100 * nullif(count(r_score), 0) / sum(count(r_score)) OVER () AS pct_of_scored,
       avg(coalesce(lifetime_spend, 0)) AS avg_spend,
       avg(coalesce(total_trips, 0)) AS avg_trips,
       avg(coalesce(days_since_last_purchase, 0)) AS avg_days_absent,
       avg(coalesce(avg_basket_value, 0)) AS avg_basket,
       avg(r_score) AS avg_r, avg(f_score) AS avg_f, avg(m_score) AS avg_m,
       avg(n_campaigns) AS avg_campaigns
FROM campaign_counts
LEFT JOIN segmented_buyers USING (household_key)
GROUP BY segmented_buyers.rfm_segment
