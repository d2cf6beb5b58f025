-- Each forecast chance of rain beside the observed amount, which may be infinite.
WITH observations AS (
    SELECT location_id, forecast_date,
        first(precipitation_sum ORDER BY fetched_at DESC, precipitation_sum DESC) AS observed
    FROM $parsed_raw
    WHERE forecast_date < CAST(make_timestamp(epoch_us(fetched_at)) AS DATE)
        AND precipitation_sum >= 0
    GROUP BY ALL
)
SELECT forecast.* EXCLUDE (measure_name), observed
FROM $readings AS forecast JOIN observations USING (location_id, forecast_date)
WHERE lead_days >= 0 AND measure_name = 'precipitation_probability_max'
