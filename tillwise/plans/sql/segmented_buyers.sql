-- uses: buyers, rfm_segments
SELECT buyers.*, r_score, f_score, m_score, rfm_segment,
       ['High Value', 'Mid Value', 'Low Value'][ntile(3) OVER (ORDER BY buyers.lifetime_spend DESC, household_key)]
           AS clv_tier
FROM buyers
JOIN rfm_segments USING (household_key)
