WITH newest AS (SELECT * EXCLUDE (fetched_at), fetched_at FROM $newest_days)
SELECT *, 'replaced' AS row_status
FROM newest SEMI JOIN weather_data USING (location_id, forecast_date)
UNION ALL
SELECT *, 'inserted' FROM newest ANTI JOIN weather_data USING (location_id, forecast_date)
UNION ALL
SELECT *, NULL, 'kept' FROM $stored_days ANTI JOIN newest USING (location_id, forecast_date)
