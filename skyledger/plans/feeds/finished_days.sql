-- Fills, rounds and classifies the rows of a table `parsed`, whose column `batch` names the batch.
-- A median is half the sum of the lower and the upper middle value, which keeps ties exact.
WITH rounded AS (
    SELECT *,
        round_even(100 * coalesce(temperature_2m_max,
            (quantile_disc(temperature_2m_max, 0.5) OVER one
                - quantile_disc(-temperature_2m_max, 0.5) OVER one) / 2), 0) / 100
                    AS temperature_max,
        round_even(100 * coalesce(temperature_2m_min,
            (quantile_disc(temperature_2m_min, 0.5) OVER one
                - quantile_disc(-temperature_2m_min, 0.5) OVER one) / 2), 0) / 100
                    AS temperature_min,
        round_even(100 * coalesce(precipitation_probability_max, 0), 0) / 100
            AS precipitation_probability,
        round_even(100 * coalesce(precipitation_sum, 0), 0) / 100 AS precipitation_total
    FROM parsed
    WINDOW one AS (PARTITION BY batch)
)
SELECT * EXCLUDE (batch, time, temperature_2m_max, temperature_2m_min, precipitation_sum,
        precipitation_probability_max),
    round_even(100 * (temperature_max - temperature_min), 0) / 100 AS temp_range,
    CASE WHEN precipitation_probability >= 60 THEN 'Rainy'
        WHEN temperature_max >= 80 THEN 'Hot'
        WHEN temperature_max <= 32 THEN 'Freezing'
        ELSE 'Mild' END AS weather_category
FROM rounded
