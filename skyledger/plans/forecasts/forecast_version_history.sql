WITH compared AS (
    SELECT *, [temperature_max, temperature_min, precipitation_probability, precipitation_total]
            AS measures,
        measures IS DISTINCT FROM lag(measures) OVER (one_day ORDER BY fetched_at) AS changed,
        count(*) OVER (one_day ORDER BY fetched_at DESC) AS batches_left
    FROM $fetched_days
    WINDOW one_day AS (PARTITION BY location_id, forecast_date)
)
SELECT location_id, forecast_date, row_number() OVER versions AS version_no,
    fetched_at AS valid_from,
    lead(fetched_at) OVER versions AS valid_to,
    batches_left - lead(batches_left, 1, 0) OVER versions AS batch_count,
    temperature_max, temperature_min, precipitation_probability, precipitation_total
FROM compared
WHERE changed
WINDOW versions AS (PARTITION BY location_id, forecast_date ORDER BY fetched_at)
