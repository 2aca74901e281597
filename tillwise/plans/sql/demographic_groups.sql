SELECT household_key,
       CASE WHEN classification_3 SIMILAR TO 'Level[123]' THEN 'Low'
            WHEN classification_3 SIMILAR TO 'Level1[012]' THEN 'High'
            ELSE 'Mid'
       END AS c3_group
FROM dim_demographics
WHERE classification_3 IS NOT NULL
