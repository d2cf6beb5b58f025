WITH lines AS (
    SELECT * FROM $traffic_advisories
    UNION ALL SELECT * FROM $agriculture_advisories
    UNION ALL SELECT * FROM $tourism_advisories
), advice AS (
    SELECT location_id,
        coalesce(string_agg(detail, ' | ' ORDER BY seq) FILTER (audience = 'traffic'), '')
            AS traffic,
        string_agg(detail, ' | ' ORDER BY seq) FILTER (audience = 'agriculture') AS agriculture,
        coalesce(string_agg(detail, ' | ' ORDER BY seq) FILTER (audience = 'tourism'), '')
            AS tourism
    FROM lines
    GROUP BY location_id
), main AS (
    SELECT location_id, weather_category AS main_category FROM $category_mix WHERE category_rank = 1
)
SELECT location_id, total_days, today_category, peak_temp, lowest_temp, avg_precipitation, hot_days,
    rainy_days, mild_days, main_category, traffic, agriculture, tourism
FROM $kpi_summary JOIN advice USING (location_id) LEFT JOIN main USING (location_id)
