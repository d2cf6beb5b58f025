-- The rows of forecast_bias_correction, apart from the prediction.
SELECT location_id, fetched_at, forecast_date, lead_days, value AS forecast_max,
    observed AS observed_max
FROM $forecast_pairs
WHERE forecast_date >= '2025-04-14' AND measure_name = 'temperature_2m_max'
