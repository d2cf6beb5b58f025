-- The rows of learned_temperature_fill, apart from the estimate.
SELECT location_id, fetched_at, forecast_date, batch_median, observed AS observed_max
FROM (
    SELECT *, median(temperature_2m_max) OVER (PARTITION BY location_id, fetched_at) AS batch_median
    FROM $parsed_raw
)
LEFT JOIN (SELECT * FROM $observed_values WHERE measure_name = 'temperature_2m_max')
    USING (location_id, forecast_date)
WHERE forecast_date IS NOT NULL AND temperature_2m_max IS NULL
    AND temperature_2m_min BETWEEN -30 AND 120
