SELECT location_id, earlier + 1 AS gap_start, forecast_date - 1 AS gap_end,
    CAST(forecast_date - earlier - 1 AS INT) AS missing_days
FROM (
    SELECT *, lag(forecast_date) OVER (PARTITION BY location_id ORDER BY forecast_date) AS earlier
    FROM weather_data
)
WHERE forecast_date - earlier > 1
