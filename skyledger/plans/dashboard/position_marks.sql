SELECT location_id, pos, forecast_date, strftime(forecast_date, '%b %d') AS label
FROM (SELECT *, count(*) OVER (PARTITION BY location_id) AS n FROM $ordered_series)
WHERE pos IN (0, n // 2, n - 1)
