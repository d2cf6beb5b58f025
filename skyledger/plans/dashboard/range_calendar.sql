SELECT location_id, forecast_date, temperature_max, temperature_min, temp_range,
    CAST(week(forecast_date) AS VARCHAR) AS iso_week, strftime(forecast_date, '%a') AS weekday_name
FROM $stored_days
