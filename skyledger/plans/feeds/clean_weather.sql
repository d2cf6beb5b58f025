WITH parsed AS (
    SELECT * EXCLUDE (bad_date), (location_id, fetched_at) AS batch
    FROM $parsed_raw
    QUALIFY NOT bool_or(bad_date) OVER (PARTITION BY location_id, fetched_at)
)
SELECT * FROM $finished_days
