SELECT payload_id, feed, origin, CASE WHEN json_valid(body) THEN json_extract(body, '$.observations') END AS observations
FROM feed_payloads
WHERE feed IN ('cpi_all', 'cpi_food', 'cpi_core', 'cpi_apparel') AND json_type(observations) = 'ARRAY'
