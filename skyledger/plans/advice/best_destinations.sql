WITH ideal AS (
    SELECT coalesce(area, 'unknown') AS area, forecast_date, location_id, location_name,
        max(outdoor_score) AS outdoor_score
    FROM $outdoor_scores LEFT JOIN locations USING (location_id)
    WHERE is_ideal AND forecast_date IS NOT NULL
    GROUP BY ALL
)
SELECT area, forecast_date,
    CAST(row_number() OVER (
        area_day ORDER BY outdoor_score DESC, location_id) AS INT) AS place_rank,
    location_id, location_name, outdoor_score, count(*) OVER area_day AS ideal_locations
FROM ideal
WINDOW area_day AS (PARTITION BY area, forecast_date)
QUALIFY place_rank <= 3
