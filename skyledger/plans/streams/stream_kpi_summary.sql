SELECT * EXCLUDE (today_category) FROM $kpi_summary
