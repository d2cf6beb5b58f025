WITH screened AS (
    SELECT *, NOT bool_or(bad_date) OVER (PARTITION BY location_id, fetched_at) AS accepted
    FROM $parsed_raw
), marked AS (
    SELECT *, accepted AND (forecast_date IS NULL OR stored IS NULL AND fetched_at
        = min(fetched_at) FILTER (accepted) OVER (PARTITION BY location_id, forecast_date))
            AS is_new
    FROM screened
    LEFT JOIN (SELECT DISTINCT location_id, forecast_date, true AS stored FROM weather_data)
        USING (location_id, forecast_date)
), batches AS (
    SELECT location_id, fetched_at, accepted, count(*) AS batch_rows,
        count(*) FILTER (is_new) AS rows_inserted
    FROM marked
    GROUP BY ALL
), running AS (
    SELECT *, (SELECT count(*) FROM weather_data WHERE location_id = batches.location_id)
        + CAST(sum(rows_inserted) OVER (PARTITION BY location_id ORDER BY fetched_at) AS BIGINT)
        AS rows_after
    FROM batches
)
SELECT location_id, fetched_at, accepted, batch_rows, rows_after - rows_inserted AS rows_before,
    rows_inserted, if(accepted, batch_rows - rows_inserted, 0) AS rows_skipped, rows_after
FROM running
