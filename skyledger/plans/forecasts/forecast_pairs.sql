-- Each forecast value beside the observed one.
SELECT * FROM $readings JOIN $observed_values USING (location_id, forecast_date, measure_name)
WHERE lead_days >= 0
