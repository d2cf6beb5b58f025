WITH waves AS (
    SELECT location_id, forecast_date, temperature_max AS high,
        2 * pi() * (forecast_date - DATE '1970-01-01') / 365.25 AS x, cos(x) AS c, sin(x) AS s
    FROM $stored_days
    WHERE forecast_date IS NOT NULL AND temperature_max BETWEEN -30 AND 120
), fits AS (
    SELECT location_id,
        (regr_slope(high, c) - regr_slope(high, s) * regr_slope(s, c)) / (1 - corr(c, s) ** 2)
            AS cos_coef,
        (regr_slope(high, s) - regr_slope(high, c) * regr_slope(c, s)) / (1 - corr(c, s) ** 2)
            AS sin_coef,
        avg(high) - cos_coef * avg(c) - sin_coef * avg(s) AS intercept,
        2 * pi() * (DATE '2025-04-01' - DATE '1970-01-01') / 365.25 AS today
    FROM waves
    GROUP BY location_id
    HAVING count(DISTINCT forecast_date) >= 365
)
SELECT location_id, count(*) AS row_count, intercept, cos_coef, sin_coef,
    sqrt(avg((high - intercept - cos_coef * c - sin_coef * s) ** 2)) AS rmse,
    intercept + cos_coef * cos(today) + sin_coef * sin(today) AS normal_today
FROM fits JOIN waves USING (location_id)
GROUP BY ALL
