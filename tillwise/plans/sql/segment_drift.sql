-- uses: rfm_segments
WITH counted AS (
    SELECT rfm_segment, expected, count(household_key) AS n_households,
           greatest((SELECT count(*) FROM rfm_segments), 1) AS n_buyers
    FROM (VALUES ('Champions', 21.5), ('Loyal', 12.1), ('Potential', 13.2), ('At Risk', 7.3), ('New', 0.2),
                 ('Other', 45.7)) AS study (rfm_segment, expected)
    LEFT JOIN rfm_segments USING (rfm_segment)
    GROUP BY rfm_segment, expected
)
SELECT rfm_segment, n_households, 100 * n_households / n_buyers AS share_pct, expected::DOUBLE AS expected_pct,
       share_pct - expected_pct AS gap_points, round(abs(gap_points), 10) > 5 AS is_drifted
FROM counted
