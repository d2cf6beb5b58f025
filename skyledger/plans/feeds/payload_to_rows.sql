WITH elements AS (
    SELECT payload_id, location_id, fetched_at,
        unnest(range(CAST(json_array_length(daily, 'time') AS BIGINT))) AS day_index,
        unnest(json_extract_string(daily, '$.time[*]')) AS time,
        unnest(json_extract_string(daily, '$.temperature_2m_max[*]')) AS temperature_2m_max,
        unnest(json_extract_string(daily, '$.temperature_2m_min[*]')) AS temperature_2m_min,
        unnest(json_extract_string(daily, '$.precipitation_sum[*]')) AS precipitation_sum,
        unnest(json_extract_string(daily, '$.precipitation_probability_max[*]'))
            AS precipitation_probability_max
    FROM $screened_payloads
    WHERE reason IS NULL
)
SELECT payload_id, CAST(day_index AS INT) AS day_index, location_id, fetched_at, time,
    CAST(nullif(regexp_extract(
        COLUMNS('^(temperature|precipitation)_'),
        '(?i)\A[[:space:]]*([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf(inity)?))[[:space:]]*\z',
        1), '') AS DOUBLE)
FROM elements
