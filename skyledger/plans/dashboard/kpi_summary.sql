WITH measured AS (SELECT *, location_id AS unit FROM $stored_days)
SELECT unit AS location_id, * EXCLUDE (unit, location_count) FROM $kpi_cards
