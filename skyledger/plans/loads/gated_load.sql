WITH checked AS (
    SELECT *, {'location_id': location_id, 'fetched_at': fetched_at} AS unit FROM $clean_weather
), gate AS (
    SELECT unit.location_id, unit.fetched_at, concat_ws(', ',
        if(row_count < 28, 'row_count', NULL), if("nulls" > 0, 'nulls', NULL),
        if(duplicates > 0, 'duplicates', NULL), if(temperature > 0, 'temperature', NULL),
        if(precipitation > 0, 'precipitation', NULL)) AS failures
    FROM $check_counts
), inserted AS (
    SELECT location_id, min(fetched_at) AS fetched_at
    FROM checked JOIN gate USING (location_id, fetched_at)
        ANTI JOIN weather_data USING (location_id, forecast_date)
    WHERE failures = ''
    GROUP BY location_id, forecast_date
)
SELECT location_id, fetched_at,
    CASE WHEN failures IS NULL THEN 'rejected' WHEN failures <> '' THEN 'held' ELSE 'loaded' END
        AS outcome,
    nullif(failures, '') AS failed_checks, batch_rows, coalesce(new_rows, 0) AS rows_inserted
FROM (SELECT location_id, fetched_at, count(*) AS batch_rows FROM raw_weather GROUP BY ALL)
LEFT JOIN gate USING (location_id, fetched_at)
LEFT JOIN (SELECT *, count(*) AS new_rows FROM inserted GROUP BY ALL)
    USING (location_id, fetched_at)
