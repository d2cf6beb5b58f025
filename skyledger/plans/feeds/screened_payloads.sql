-- Each payload once, with its member `daily` and the reason to reject it, if any.
WITH documents AS (
    SELECT DISTINCT *, TRY_CAST(body AS JSON) AS document FROM payloads
), members AS (
    SELECT *, document -> 'daily' AS daily,
        json_extract(document, ['/daily/time', '/daily/temperature_2m_max',
            '/daily/temperature_2m_min',
            '/daily/precipitation_sum', '/daily/precipitation_probability_max']) AS arrays
    FROM documents
)
SELECT payload_id, location_id, fetched_at, daily,
    CASE WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN json_type(daily) IS DISTINCT FROM 'OBJECT' THEN 'no_daily'
        WHEN len([a FOR a IN arrays IF json_type(a) = 'ARRAY']) < 5 THEN 'missing_array'
        WHEN list_unique([json_array_length(a) FOR a IN arrays]) > 1 THEN 'unequal_lengths'
        WHEN len([t FOR t IN json_extract_string(daily, '$.time[*]') IF t <> '' AND NOT (
            regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND t NOT LIKE '0000%'
            AND TRY_CAST(left(t, 10) AS DATE) IS NOT NULL)]) > 0 THEN 'bad_date'
    END AS reason
FROM members
