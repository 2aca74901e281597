-- uses: rfm_segments
WITH listed AS (
    SELECT household_key, coalesce(list(segment_label ORDER BY segment_label) FILTER (segment_label IS NOT NULL), []) AS own
    FROM dim_households
    LEFT JOIN household_labels USING (household_key)
    GROUP BY household_key
)
SELECT household_key, rfm_segment, rfm_code, coalesce(lifetime_spend, 0) AS lifetime_spend,
       CASE WHEN rfm_segment IS NULL OR list_contains(own, rfm_segment) THEN own ELSE own || [rfm_segment] END AS labels,
       coalesce(array_to_string(labels, '|'), '') AS segments
FROM listed
LEFT JOIN rfm_segments USING (household_key)
