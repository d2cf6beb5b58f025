-- The true counts that approx_feed_coverage estimates.
WITH fetched AS (
    SELECT location_id, CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS fetch_date,
        location_id || '/' || forecast_date AS location_day
    FROM $parsed_raw
)
SELECT fetch_date, count(*) AS row_count, count(DISTINCT location_id) AS locations,
    count(DISTINCT location_day) AS location_days,
    (SELECT count(DISTINCT location_day) FROM fetched WHERE fetch_date <= today.fetch_date)
        AS location_days_so_far
FROM fetched AS today
GROUP BY fetch_date
