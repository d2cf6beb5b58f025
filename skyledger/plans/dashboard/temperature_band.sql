WITH kept AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY pos) - 1 AS i,
        count(*) OVER (PARTITION BY request_id) AS n
    FROM $filtered_view
)
SELECT request_id, i AS vertex, 'max' AS edge, forecast_date, temperature_max AS temperature
FROM kept
UNION ALL
SELECT request_id, 2 * n - 1 - i, 'min', forecast_date, temperature_min FROM kept
