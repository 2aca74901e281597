-- uses: labelled_households
SELECT household_key, rfm_segment, rfm_code, segments
FROM labelled_households
