SELECT location_id, forecast_date, precipitation_total, (precipitation_total > 0) IS TRUE AS is_wet
FROM $stored_days
