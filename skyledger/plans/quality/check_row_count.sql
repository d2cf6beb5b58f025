SELECT location_id, count(stored.location_id) AS row_count, row_count = 28 AS passed_exact,
    row_count >= 28 AS passed_at_least, count(locations.location_id) > 0 AS listed
FROM weather_data AS stored FULL JOIN locations USING (location_id)
GROUP BY location_id
