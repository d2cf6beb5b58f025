WITH loaded AS MATERIALIZED (SELECT * FROM $stream_ingest),
earlier AS (SELECT * FROM $dashboard_refresh),
later AS (WITH weather_data AS (SELECT * FROM loaded) SELECT * FROM $dashboard_refresh),
today AS (
    SELECT location_id, min(weather_category) FILTER (forecast_date = '2025-04-21') AS category
    FROM loaded
    GROUP BY location_id
)
SELECT location_id, rows_inserted, all_passed,
    later.* EXCLUDE (location_id) REPLACE (coalesce(category, 'Mild') AS today_category),
    concat_ws(', ',
        if(later.traffic <> coalesce(earlier.traffic, ''), 'traffic', NULL),
        if(later.agriculture <> coalesce(earlier.agriculture, ''), 'agriculture', NULL),
        if(later.tourism <> coalesce(earlier.tourism, ''), 'tourism', NULL)) AS changed_advice
FROM later JOIN $etl_daily_run USING (location_id) JOIN today USING (location_id)
LEFT JOIN earlier USING (location_id)
