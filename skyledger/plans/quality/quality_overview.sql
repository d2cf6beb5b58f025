WITH empty_locations AS (
    SELECT location_id,
        unnest(['row_count', 'nulls', 'duplicates', 'temperature', 'precipitation', 'schema'])
            AS check_name
    FROM locations ANTI JOIN weather_data USING (location_id)
), verdicts AS (
    SELECT * FROM $quality_report
    UNION ALL
    SELECT location_id, check_name, check_name <> 'row_count', 0, false FROM empty_locations
)
SELECT coalesce(area, 'unknown') AS area, check_name, count(*) AS locations_checked,
    count(*) FILTER (NOT passed) AS locations_failed,
        CAST(sum(observed) AS BIGINT) AS observed_total,
    count(*) FILTER (all_passed) AS locations_ready
FROM verdicts LEFT JOIN locations USING (location_id)
GROUP BY ALL
