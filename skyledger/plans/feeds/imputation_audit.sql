SELECT location_id, fetched_at, count(*) AS row_count,
    count(*) - count(temperature_2m_max) AS missing_max,
    count(*) - count(temperature_2m_min) AS missing_min,
    count(*) - count(precipitation_sum) AS missing_total,
    count(*) - count(precipitation_probability_max) AS missing_probability,
    median(temperature_2m_max) AS median_max,
    median(temperature_2m_min) AS median_min,
    count(*) - count(forecast_date)
        + if(median_max IS NULL, count(*), 0) + if(median_min IS NULL, count(*), 0)
            AS remaining_nulls
FROM $parsed_raw
GROUP BY location_id, fetched_at
HAVING NOT bool_or(bad_date)
