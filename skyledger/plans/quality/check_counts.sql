-- What the six checks observe in a table `checked`, for each value of its column `unit`.
SELECT unit, count(*) AS row_count,
    7 * count(*) - count(forecast_date) - count(temperature_max) - count(temperature_min)
        - count(precipitation_probability) - count(precipitation_total) - count(temp_range)
        - count(weather_category) AS "nulls",
    count(*) FILTER (copies > 1) AS duplicates,
    count(*) FILTER (temperature_max NOT BETWEEN -30 AND 120
        OR temperature_min NOT BETWEEN -30 AND 120) AS temperature,
    count(*) FILTER (precipitation_probability NOT BETWEEN 0 AND 100 OR precipitation_total < 0)
        AS precipitation,
    CAST(0 AS BIGINT) AS "schema"
FROM (SELECT *, count(*) OVER (PARTITION BY unit, forecast_date) AS copies FROM checked)
GROUP BY unit
