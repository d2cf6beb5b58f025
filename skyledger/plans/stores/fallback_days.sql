-- The secondary store with its dates read and null in place of NaN.
SELECT location_id,
    CASE WHEN regexp_matches(forecast_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND forecast_date NOT LIKE '0000%'
        THEN TRY_CAST(left(forecast_date, 10) AS DATE) END AS forecast_date,
    nullif(COLUMNS('^(temp|precipitation)'), CAST('NaN' AS DOUBLE)), weather_category
FROM weather_fallback
