WITH latest AS (
    SELECT * FROM payloads
    QUALIFY row_number() OVER (
        PARTITION BY location_id ORDER BY fetched_at DESC, payload_id DESC) = 1
)
SELECT location_id,
    CASE WHEN (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) IS NOT TRUE
            THEN 'bad_location'
        WHEN latest.http_status IS NULL THEN 'no_response'
        WHEN latest.http_status >= 400 THEN 'http_error'
        ELSE 'ok' END AS outcome,
    CASE WHEN outcome IN ('ok', 'http_error') THEN latest.http_status END AS http_status,
    CASE WHEN outcome IN ('ok', 'http_error') THEN latest.body END AS body
FROM locations LEFT JOIN latest USING (location_id)
