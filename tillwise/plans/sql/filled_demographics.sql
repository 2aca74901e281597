-- uses: buyers
WITH answers AS (
    SELECT household_key, attribute, answer
    FROM (SELECT household_key, COLUMNS('classification_.') FROM buyers LEFT JOIN dim_demographics USING (household_key))
    UNPIVOT INCLUDE NULLS (answer FOR attribute IN (COLUMNS('classification_.')))
), commonest AS (
    SELECT DISTINCT ON (attribute) attribute, answer AS fill
    FROM answers
    WHERE answer IS NOT NULL
    GROUP BY attribute, answer
    ORDER BY attribute, count(*) DESC, answer
)
SELECT household_key, attribute, coalesce(answer, fill, 'Unknown') AS level_value, answer IS NULL AS was_filled,
       dense_rank() OVER (PARTITION BY attribute ORDER BY level_value)::INT - 1 AS code
FROM answers
LEFT JOIN commonest USING (attribute)
