SELECT location_id, column_name, count(*) AS null_count
FROM (SELECT location_id, COLUMNS(* EXCLUDE (location_id)) IS NULL FROM $stored_days)
UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (location_id))))
WHERE missing
GROUP BY ALL
