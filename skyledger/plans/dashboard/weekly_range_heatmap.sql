SELECT location_id, CAST(isoyear(forecast_date) AS INT) AS iso_year,
    CAST(week(forecast_date) AS INT) AS iso_week,
    avg(temp_range) FILTER (isodow(forecast_date) = 1) AS range_mon,
    avg(temp_range) FILTER (isodow(forecast_date) = 2) AS range_tue,
    avg(temp_range) FILTER (isodow(forecast_date) = 3) AS range_wed,
    avg(temp_range) FILTER (isodow(forecast_date) = 4) AS range_thu,
    avg(temp_range) FILTER (isodow(forecast_date) = 5) AS range_fri,
    avg(temp_range) FILTER (isodow(forecast_date) = 6) AS range_sat,
    avg(temp_range) FILTER (isodow(forecast_date) = 7) AS range_sun
FROM $stored_days
WHERE forecast_date IS NOT NULL
GROUP BY ALL
