WITH lists AS (
    SELECT payload_id,
           CASE WHEN json_valid(body) THEN body END AS document,
           json_extract_string(document, '$.daily.time[*]') AS dates,
           json_extract(document, '$.daily.temperature_2m_max[*]') AS temperatures,
           json_extract(document, '$.daily.precipitation_sum[*]') AS rainfalls
    FROM feed_payloads
    WHERE feed = 'weather'
), entries AS (
    SELECT payload_id, generate_subscripts(dates, 1) AS position, unnest(dates) AS date_text,
           unnest(temperatures)::DOUBLE AS temperature, unnest(rainfalls)::DOUBLE AS rainfall
    FROM lists
    WHERE len(dates) = len(temperatures) AND len(dates) = len(rainfalls)
      AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'],
                       [json_type(reading) FOR reading IN temperatures || rainfalls])
)
SELECT try_cast(date_text AS DATE) AS calendar_date,
       (calendar_date - DATE '2022-12-31')::INT AS day,
       round(temperature::DECIMAL(38, 9), 1)::DECIMAL(5, 1) AS temp_max_f,
       round(rainfall::DECIMAL(38, 9), 1)::DECIMAL(6, 1) AS precip_mm,
       coalesce(rainfall > 2.5, false)::INT AS rain_flag,
       coalesce(temperature > 95, false)::INT AS extreme_heat_flag,
       coalesce(temperature < 32, false)::INT AS extreme_cold_flag,
       CASE WHEN extreme_cold_flag = 1 THEN 'Extreme Cold'
            WHEN extreme_heat_flag = 1 THEN 'Extreme Heat'
            WHEN rain_flag = 1 THEN 'Rain'
            ELSE 'Normal'
       END AS weather_condition
FROM entries
WHERE calendar_date::VARCHAR = date_text AND calendar_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-11'
QUALIFY row_number() OVER (PARTITION BY date_text ORDER BY payload_id DESC, position DESC) = 1
