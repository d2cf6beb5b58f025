SELECT location_id,
    row_number() OVER (
        PARTITION BY location_id
        ORDER BY forecast_date, temperature_max, temperature_min, precipitation_probability,
            precipitation_total, temp_range, weather_category) - 1 AS pos,
    * EXCLUDE (location_id)
FROM $stored_days
