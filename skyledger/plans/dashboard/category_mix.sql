SELECT location_id, weather_category, day_count, 100 * day_count / classified AS percent_of_days,
    CAST(row_number() OVER (
        PARTITION BY location_id ORDER BY day_count DESC, weather_category) AS INT)
        AS category_rank,
    total_days
FROM (SELECT location_id, weather_category, count(*) AS day_count FROM weather_data GROUP BY ALL)
JOIN (
    SELECT location_id, count(*) AS total_days, count(weather_category) AS classified
    FROM weather_data
    GROUP BY ALL
) USING (location_id)
WHERE weather_category IS NOT NULL
