SELECT location_id,
    CAST(row_number() OVER (
        PARTITION BY location_id ORDER BY outdoor_score DESC, forecast_date) AS INT)
        AS day_rank,
    forecast_date, outdoor_score
FROM $rated_store
WHERE outdoor_score >= 80 AND forecast_date IS NOT NULL
QUALIFY day_rank <= 3
