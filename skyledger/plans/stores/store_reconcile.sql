WITH both_stores AS (
    SELECT true AS is_primary, * FROM $stored_days
    UNION ALL
    SELECT false, * FROM $fallback_days
), dates AS (
    SELECT location_id, forecast_date IS NOT NULL AS dated,
        count(*) FILTER (is_primary) AS in_primary, count(*) FILTER (NOT is_primary) AS in_fallback,
        count(DISTINCT version) FILTER (is_primary) = count(DISTINCT version)
            AND count(DISTINCT version) FILTER (NOT is_primary) = count(DISTINCT version) AS same
    FROM (
        SELECT *, (temperature_max, temperature_min, precipitation_probability, precipitation_total,
            temp_range, weather_category) AS version
        FROM both_stores
    )
    GROUP BY location_id, forecast_date
)
SELECT location_id,
    count(*) FILTER (dated AND in_fallback = 0) AS only_primary,
    count(*) FILTER (dated AND in_primary = 0) AS only_fallback,
    count(*) FILTER (dated AND same) AS dates_equal,
    count(*) FILTER (dated AND in_primary > 0 AND in_fallback > 0 AND NOT same) AS dates_different,
    CAST(sum(if(dated, 0, in_primary)) AS BIGINT) AS undated_primary,
    CAST(sum(if(dated, 0, in_fallback)) AS BIGINT) AS undated_fallback
FROM dates
GROUP BY location_id
