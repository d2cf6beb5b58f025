WITH checked AS (
    SELECT *, location_id AS unit FROM $stream_ingest
), intake AS (
    SELECT location_id, count(*) - count(reason) AS accepted, count(reason) AS rejected,
        sum(json_array_length(daily, 'time')) FILTER (reason IS NULL) AS offered
    FROM $screened_payloads
    GROUP BY location_id
), at_start AS (
    SELECT location_id, count(*) AS held FROM weather_data GROUP BY location_id
)
SELECT location_id,
    coalesce(accepted, 0) AS payloads_accepted,
    coalesce(rejected, 0) AS payloads_rejected,
    coalesce(held, 0) AS rows_before,
    coalesce(row_count, 0) - rows_before AS rows_inserted,
    CAST(coalesce(offered, 0) AS BIGINT) - rows_inserted AS rows_skipped,
    coalesce(row_count, 0) AS rows_stored,
    if(rows_stored < 28, 1, 0) + if("nulls" > 0, 1, 0) + if(duplicates > 0, 1, 0)
        + if(temperature > 0, 1, 0) + if(precipitation > 0, 1, 0) AS checks_failed,
    checks_failed = 0 AS all_passed
FROM intake FULL JOIN at_start USING (location_id) LEFT JOIN $check_counts ON unit = location_id
