WITH highs AS (
    SELECT *, 2 * pi() * (forecast_date - DATE '1970-01-01') / 365.25 AS x
    FROM $stored_days
    WHERE temperature_max BETWEEN -30 AND 120
)
SELECT location_id, forecast_date, temperature_max,
    intercept + cos_coef * cos(x) + sin_coef * sin(x) AS normal_max,
    temperature_max - normal_max AS anomaly
FROM highs JOIN $seasonal_temperature_model USING (location_id)
WHERE abs(anomaly) > greatest(2.5 * rmse, 0.01)
