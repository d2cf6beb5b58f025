-- The points that scatter_sample draws from.
SELECT coalesce(area, 'unknown') AS area, weather_category, location_id, forecast_date,
    temperature_max, precipitation_probability
FROM $stored_days LEFT JOIN locations USING (location_id)
WHERE temperature_max IS NOT NULL AND precipitation_probability IS NOT NULL
    AND weather_category IN ('Hot', 'Mild', 'Rainy', 'Freezing')
