SELECT centre.location_id, centre.forecast_date, count(*) AS period_rows,
    max(temperature_max) AS highest_temp, min(temperature_min) AS lowest_temp,
    count(*) FILTER (weather_category = 'Hot') AS hot_days,
    count(*) FILTER (weather_category = 'Rainy') AS rainy_days,
    count(*) FILTER (weather_category = 'Mild') AS mild_days,
    CAST(coalesce(sum(exact_rain), 0) AS DOUBLE) AS total_rainfall,
    total_rainfall <= 1 AS irrigation_needed
FROM (SELECT DISTINCT location_id, forecast_date FROM weather_data) AS centre
JOIN $rated_store AS near ON near.location_id = centre.location_id
    AND near.forecast_date BETWEEN centre.forecast_date - 14 AND centre.forecast_date + 13
GROUP BY centre.location_id, centre.forecast_date
