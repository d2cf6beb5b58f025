SELECT *, (forecast_date = '2025-04-01') IS TRUE AS is_today,
    epoch_ms(DATE '2025-04-01') AS today_millis,
    (precipitation_total > 0) IS TRUE AS is_wet,
    strftime(forecast_date, '%b %d') || ' - ' || weather_category AS label,
    CAST(week(forecast_date) AS VARCHAR) AS iso_week,
    strftime(forecast_date, '%a') AS weekday_name
FROM $filtered_view
