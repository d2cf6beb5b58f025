SELECT location_id, location_name,
    strftime(first_date, '%b %d') || ' : ' || strftime(last_date, '%b %d, %Y') AS period_label,
    'Today: ' || coalesce(today_category, 'Mild') AS today_label,
    'Updated: April 01, 2025' AS updated_label
FROM locations LEFT JOIN $kpi_summary USING (location_id)
