-- uses: labelled_households
SELECT segment_label, count(DISTINCT household_key) AS n_households
FROM (SELECT household_key, unnest(labels) AS segment_label FROM labelled_households)
GROUP BY segment_label
