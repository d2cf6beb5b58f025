WITH checked AS (SELECT *, location_id AS unit FROM $stored_days),
observations AS (
    SELECT *, if(check_name = 'row_count', observed >= 28, observed = 0) AS passed
    FROM $check_counts UNPIVOT (observed FOR check_name IN (COLUMNS(* EXCLUDE (unit))))
)
SELECT unit AS location_id, check_name, passed, observed,
    bool_and(passed) OVER (PARTITION BY unit) AS all_passed
FROM observations
