SELECT location_id, forecast_date, temperature_max, temperature_min,
    (forecast_date = '2025-04-01') IS TRUE AS is_today, epoch_ms(DATE '2025-04-01') AS today_millis
FROM $stored_days
