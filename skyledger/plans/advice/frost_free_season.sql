WITH rated AS (SELECT * FROM $rated_store WHERE forecast_date IS NOT NULL),
frosts AS (
    SELECT location_id, forecast_date AS last_frost,
        lead(forecast_date) OVER (PARTITION BY location_id ORDER BY forecast_date) AS next_frost
    FROM rated
    WHERE frost
), longest AS (
    SELECT * FROM frosts
    WHERE next_frost > last_frost
    QUALIFY row_number() OVER (
        PARTITION BY location_id ORDER BY next_frost - last_frost DESC, last_frost) = 1
)
SELECT longest.*, CAST(next_frost - last_frost - 1 AS INT) AS season_days,
    count(DISTINCT forecast_date) AS stored_days,
    count(DISTINCT forecast_date) FILTER (planting) AS planting_days,
    CAST(coalesce(sum(exact_rain), 0) AS DOUBLE) AS total_rainfall
FROM longest LEFT JOIN rated ON rated.location_id = longest.location_id
    AND forecast_date > last_frost AND forecast_date < next_frost
GROUP BY ALL
