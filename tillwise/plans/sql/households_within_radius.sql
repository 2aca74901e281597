-- uses: household_store
SELECT household_key, store_id,
       2 * 6378137 * asin(sqrt(
           sin(radians(latitude - 33.1032) / 2) ^ 2
           + cos(radians(33.1032)) * cos(radians(latitude)) * sin(radians(longitude + 96.6698) / 2) ^ 2
       )) AS distance_metres,
       round(distance_metres / 1609.34, 2) AS distance_miles,
       row_number() OVER (ORDER BY distance_metres, household_key) <= 10 AS is_nearest_ten,
       count(*) OVER () AS n_within
FROM household_store
WHERE distance_metres <= 8046.72
