-- Each measure of each location and date, as last reported after that day.
SELECT location_id, forecast_date, measure_name,
    first(value ORDER BY fetched_at DESC, value DESC) AS observed
FROM $readings
WHERE lead_days < 0 AND measure_name <> 'precipitation_probability_max'
GROUP BY ALL
