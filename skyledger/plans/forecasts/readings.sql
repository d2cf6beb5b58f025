-- One row per dated raw row and measure with a possible value.
SELECT location_id, fetched_at, forecast_date, measure_name, value,
    CAST(forecast_date - CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS INT) AS lead_days
FROM $parsed_raw UNPIVOT (value FOR measure_name IN (COLUMNS('^(temperature|precipitation)_')))
WHERE forecast_date IS NOT NULL AND CASE measure_name
    WHEN 'precipitation_sum' THEN value >= 0 AND isfinite(value)
    WHEN 'precipitation_probability_max' THEN value BETWEEN 0 AND 100
    ELSE value BETWEEN -30 AND 120 END
