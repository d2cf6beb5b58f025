SELECT * FROM $stored_days
WHERE COLUMNS(*) IS NOT NULL
    AND temperature_max BETWEEN -30 AND 120 AND temperature_min BETWEEN -30 AND 120
    AND precipitation_probability BETWEEN 0 AND 100 AND precipitation_total >= 0
QUALIFY row_number() OVER (
    PARTITION BY location_id, forecast_date
    ORDER BY temperature_max, temperature_min, precipitation_probability, precipitation_total,
        temp_range, weather_category) = 1
