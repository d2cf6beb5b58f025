-- What stored_table_compaction reports, apart from the number of files.
SELECT CAST(date_trunc('month', forecast_date) AS DATE) AS month_start, count(*) AS row_count,
    count(DISTINCT location_id) AS location_count,
    min(forecast_date) AS first_date, max(forecast_date) AS last_date
FROM weather_data
GROUP BY month_start
