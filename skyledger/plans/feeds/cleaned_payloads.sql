-- The cleaned days of every usable payload.
WITH parsed AS (
    SELECT *, payload_id AS batch, TRY_CAST(left(time, 10) AS DATE) AS forecast_date
    FROM $payload_to_rows
)
SELECT * FROM $finished_days
