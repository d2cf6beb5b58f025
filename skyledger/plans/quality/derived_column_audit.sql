SELECT location_id, forecast_date, temp_range,
    round_even(100 * (temperature_max - temperature_min), 0) / 100 AS expected_range,
    weather_category,
    CASE WHEN precipitation_probability >= 60 THEN 'Rainy'
        WHEN temperature_max >= 80 THEN 'Hot'
        WHEN temperature_max <= 32 THEN 'Freezing'
        ELSE 'Mild' END AS expected_category
FROM $stored_days
WHERE temp_range IS DISTINCT FROM expected_range
    OR weather_category IS DISTINCT FROM expected_category
