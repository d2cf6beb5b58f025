-- Raw rows with their date and measures read. Unreadable values are null.
WITH typed AS (
    SELECT location_id, fetched_at, time,
        CASE WHEN regexp_matches(time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND time NOT LIKE '0000%'
            THEN TRY_CAST(left(time, 10) AS DATE) END AS forecast_date,
        CAST(nullif(regexp_extract(
            COLUMNS('^(temperature|precipitation)_'),
            '(?i)\A[[:space:]]*([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf(inity)?))[[:space:]]*\z',
            1), '') AS DOUBLE)
    FROM raw_weather
)
SELECT *, coalesce(time <> '' AND forecast_date IS NULL, false) AS bad_date
FROM typed
