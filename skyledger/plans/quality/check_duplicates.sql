SELECT *, count(*) OVER (PARTITION BY location_id, forecast_date) AS copies
FROM $stored_days
QUALIFY copies > 1
