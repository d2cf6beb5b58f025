SELECT 'primary_up' AS scenario, 'primary' AS store_name, * FROM $stored_days
UNION ALL
SELECT 'primary_down', 'fallback', * FROM $fallback_days
