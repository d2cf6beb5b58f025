SELECT * EXCLUDE (payload_id, day_index, fetched_at), payload_id, fetched_at
FROM $cleaned_payloads
WHERE forecast_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location_id, forecast_date
    ORDER BY fetched_at DESC, payload_id DESC, day_index DESC) = 1
