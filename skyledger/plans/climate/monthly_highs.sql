-- The values whose quantiles approx_temperature_quantiles estimates.
SELECT coalesce(area, 'unknown') AS area, month(forecast_date) AS month_of_year, temperature_max
FROM $stored_days LEFT JOIN locations USING (location_id)
WHERE forecast_date IS NOT NULL AND temperature_max IS NOT NULL
