-- uses: price_payloads
WITH listed AS (
    SELECT payload_id, feed, origin,
           unnest(observations::JSON[]) AS observation, generate_subscripts(observations::JSON[], 1) AS position
    FROM price_payloads
)
SELECT feed, origin, left(observation ->> 'date', 7) AS ym,
       CASE WHEN regexp_full_match(observation ->> 'value', '[-+]?[0-9.]+')
            THEN try_cast(observation ->> 'value' AS DOUBLE)
       END AS level
FROM listed
WHERE try_cast(observation ->> 'date' AS DATE)::VARCHAR = (observation ->> 'date')
QUALIFY row_number() OVER (PARTITION BY feed, origin, ym ORDER BY payload_id DESC, position DESC) = 1
