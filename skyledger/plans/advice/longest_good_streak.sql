WITH good AS (
    SELECT *, pos - row_number() OVER (PARTITION BY location_id ORDER BY pos) AS run
    FROM $rated_store
    WHERE outdoor_score >= 70 AND forecast_date IS NOT NULL
), longest AS (
    SELECT location_id, count(*) AS length, min(forecast_date) AS start_date,
        max(forecast_date) AS end_date
    FROM good
    GROUP BY location_id, run
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY length DESC, run) = 1
)
SELECT location_id, coalesce(length, 0) AS streak_days, start_date, end_date
FROM (SELECT DISTINCT location_id FROM weather_data) LEFT JOIN longest USING (location_id)
