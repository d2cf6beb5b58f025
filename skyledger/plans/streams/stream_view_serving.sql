SELECT request_id, location_id, count(pos) AS points, min(forecast_date) AS first_date,
    max(forecast_date) AS last_date, max(temperature_max) AS highest_temp,
    min(temperature_min) AS lowest_temp, count(*) FILTER (precipitation_total > 0) AS wet_days,
    coalesce(stored_rows, 0) AS total_days
FROM view_requests
LEFT JOIN $filtered_view USING (request_id, location_id)
LEFT JOIN (SELECT location_id, count(*) AS stored_rows FROM weather_data GROUP BY ALL)
    USING (location_id)
GROUP BY ALL
