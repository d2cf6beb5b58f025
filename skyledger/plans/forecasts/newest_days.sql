-- The cleaned row of each date's latest batch.
SELECT * FROM $fetched_days
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY location_id, forecast_date)
