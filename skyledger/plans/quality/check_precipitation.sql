SELECT location_id, forecast_date, precipitation_probability, precipitation_total,
    (precipitation_probability BETWEEN 0 AND 100) IS FALSE AS probability_invalid,
    (precipitation_total < 0) IS TRUE AS total_invalid
FROM $stored_days
WHERE probability_invalid OR total_invalid
