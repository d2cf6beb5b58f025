SELECT location_id, count(*) AS rows_compared,
    count(*) FILTER (stored.weather_category IS DISTINCT FROM newest.weather_category)
        AS category_changes,
    count(*) FILTER (newest.temperature_min < 32 AND coalesce(stored.temperature_min, 32) >= 32)
        AS missed_frosts,
    avg(abs(stored.temperature_max - newest.temperature_max)) AS mean_abs_max_change,
    max(abs(stored.temperature_max - newest.temperature_max)) AS largest_max_change
FROM $stored_days AS stored JOIN $newest_days AS newest USING (location_id, forecast_date)
GROUP BY location_id
