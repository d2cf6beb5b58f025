WITH asked AS (
    SELECT *, CAST(make_timestamp(epoch_us(requested_at)) AS DATE) AS forecast_date
    FROM view_requests
)
SELECT request_id, asked.location_id, asked.forecast_date, fetched_at, temperature_max,
    precipitation_probability, coalesce(weather_category, 'Mild') AS weather_category
FROM asked ASOF LEFT JOIN $fetched_days AS known ON known.location_id = asked.location_id
    AND known.forecast_date = asked.forecast_date AND requested_at >= fetched_at
