-- The KPI cards of a table `measured`, for each value of its column `unit`.
-- Quotients are rounded half to even in whole-number arithmetic.
WITH cents AS (
    SELECT unit, location_id, forecast_date, weather_category,
        CAST(100 * TRY_CAST(COLUMNS('^(temp|precipitation)') AS DECIMAL(18, 2)) AS HUGEINT)
    FROM measured
), totals AS (
    SELECT unit, count(DISTINCT location_id) AS location_count, count(*) AS total_days,
        min(forecast_date) AS first_date, max(forecast_date) AS last_date,
        [[max(temperature_max), 10], [min(temperature_min), 10],
            [sum(precipitation_total), nullif(count(precipitation_total), 0)],
            [sum(temp_range), 10 * nullif(count(temp_range), 0)]] AS quotients,
        count(*) FILTER (weather_category = 'Hot') AS hot_days,
        count(*) FILTER (weather_category = 'Rainy') AS rainy_days,
        count(*) FILTER (weather_category = 'Mild') AS mild_days,
        coalesce(min(weather_category) FILTER (forecast_date = '2025-04-01'), 'Mild')
            AS today_category
    FROM cents
    GROUP BY unit
), rounded AS (
    SELECT *, [sign(q[1]) * ((2 * abs(q[1]) + q[2] - 1 + abs(q[1]) // q[2] % 2) // (2 * q[2]))
        FOR q IN quotients] AS steps
    FROM totals
)
SELECT unit, location_count, total_days, first_date, last_date, steps[1] / 10 AS peak_temp,
    steps[2] / 10 AS lowest_temp, steps[3] / 100 AS avg_precipitation,
        steps[4] / 10 AS avg_temp_swing,
    hot_days, rainy_days, mild_days, today_category
FROM rounded
