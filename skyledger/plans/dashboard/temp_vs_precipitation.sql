SELECT location_id, forecast_date, temperature_max, precipitation_probability, weather_category,
    strftime(forecast_date, '%b %d') || ' - ' || weather_category AS label
FROM $stored_days
