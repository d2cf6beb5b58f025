SELECT * FROM $fallback_days ANTI JOIN weather_data USING (location_id, forecast_date)
WHERE forecast_date IS NOT NULL
