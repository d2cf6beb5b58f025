-- The rows of rain_probability_model, apart from the prediction.
SELECT location_id, fetched_at, forecast_date, lead_days, value AS forecast_probability,
    observed > 0.1 AS wet_road
FROM $rain_pairs
WHERE forecast_date >= '2025-04-14'
