-- The cleaned raw rows of each date's earliest batch, and all undated ones.
SELECT * FROM $clean_weather
QUALIFY forecast_date IS NULL
    OR rank() OVER (PARTITION BY location_id, forecast_date ORDER BY fetched_at) = 1
