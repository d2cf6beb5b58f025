-- The cleaned rows of each date's earliest payload, and all undated ones.
SELECT * EXCLUDE (payload_id, day_index, fetched_at), payload_id FROM $cleaned_payloads
QUALIFY forecast_date IS NULL
    OR rank() OVER (PARTITION BY location_id, forecast_date ORDER BY fetched_at, payload_id) = 1
