-- The primary store with null in place of NaN.
SELECT location_id, forecast_date,
    nullif(COLUMNS('^(temp|precipitation)'), CAST('NaN' AS DOUBLE)), weather_category
FROM weather_data
