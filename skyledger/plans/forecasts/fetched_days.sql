-- One cleaned row per batch and date.
SELECT * FROM $clean_weather
WHERE forecast_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location_id, forecast_date, fetched_at
    ORDER BY temperature_max, temperature_min, precipitation_probability, precipitation_total) = 1
