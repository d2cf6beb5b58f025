WITH RECURSIVE missing AS (
    SELECT location_id, CAST(unnest(generate_series(
        CAST(min(forecast_date) AS TIMESTAMP),
            TIMESTAMP '2025-04-13', INTERVAL 1 DAY)) AS DATE) AS day
    FROM weather_data
    GROUP BY location_id
    EXCEPT
    SELECT location_id, forecast_date FROM weather_data
), requests AS (
    SELECT location_id, 1 AS request_no, min(day) AS start_date FROM missing GROUP BY location_id
    UNION ALL
    SELECT location_id, request_no + 1, min(day)
    FROM requests JOIN missing USING (location_id)
    WHERE day > start_date + 27
    GROUP BY location_id, request_no
)
SELECT location_id, request_no, start_date, start_date + 27 AS end_date,
    CAST(count(*) AS INT) AS missing_days
FROM requests JOIN missing USING (location_id)
WHERE day BETWEEN start_date AND start_date + 27
GROUP BY location_id, request_no, start_date
