WITH checked AS (SELECT *, location_id AS unit FROM $stored_days)
SELECT unit AS location_id, row_count, "nulls" AS null_cells, duplicates AS duplicate_rows,
    temperature AS temperature_rows, precipitation AS precipitation_rows,
    row_count >= 28 AND "nulls" + duplicates + temperature + precipitation = 0 AS all_passed
FROM $check_counts
