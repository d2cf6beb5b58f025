WITH kept AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY pos) - 1 AS i,
        count(*) OVER (PARTITION BY location_id) AS n
    FROM $ordered_series
    WHERE pos BETWEEN 7 AND 365 AND weather_category = 'Mild'
)
SELECT location_id, unnest(['max', 'min', 'rain', 'band', 'band']) AS trace_name,
    unnest([i, i, i, i, 2 * n - 1 - i]) AS point_no,
    forecast_date, CAST(NULL AS VARCHAR) AS weather_category,
    unnest([temperature_max, temperature_min, precipitation_total, temperature_max,
        temperature_min]) AS point_value
FROM kept
UNION ALL
SELECT location_id, 'mix', category_rank, NULL, weather_category, day_count FROM $category_mix
