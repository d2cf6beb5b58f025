SELECT location_id, forecast_date, temperature_max, temperature_min,
    (temperature_max BETWEEN -30 AND 120) IS FALSE AS max_invalid,
    (temperature_min BETWEEN -30 AND 120) IS FALSE AS min_invalid
FROM $stored_days
WHERE max_invalid OR min_invalid
