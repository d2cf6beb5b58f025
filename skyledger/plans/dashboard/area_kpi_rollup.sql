WITH placed AS (
    SELECT days.*, coalesce(area, 'unknown') AS area,
        CAST(date_trunc('month', forecast_date) AS DATE) AS month_start
    FROM $stored_days AS days LEFT JOIN locations USING (location_id)
), measured AS (
    SELECT *, unnest([
        {'rollup_level': 'area_month', 'area': area, 'month_start': month_start},
        {'rollup_level': 'area', 'area': area, 'month_start': NULL},
        {'rollup_level': 'total', 'area': NULL, 'month_start': NULL}]) AS unit
    FROM placed
)
SELECT unit.*, * EXCLUDE (unit, first_date, last_date, today_category) FROM $kpi_cards
