SELECT * FROM $stored_days
UNION ALL
SELECT * FROM $database_load ANTI JOIN weather_data USING (location_id, forecast_date)
