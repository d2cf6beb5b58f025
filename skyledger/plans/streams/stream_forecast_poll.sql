WITH recorded AS (
    SELECT *, CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS fetch_date FROM payloads
), answers AS (
    SELECT poll_date, location_id,
        first(payload_id ORDER BY fetched_at DESC, payload_id DESC) AS payload_id
    FROM recorded JOIN locations USING (location_id)
    JOIN (SELECT DISTINCT fetch_date AS poll_date FROM recorded) ON fetch_date <= poll_date
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
)
SELECT days.* EXCLUDE (payload_id, day_index, fetched_at), poll_date
FROM $cleaned_payloads AS days JOIN answers USING (location_id, payload_id)
QUALIFY forecast_date IS NULL
    OR poll_date = min(poll_date) OVER (PARTITION BY location_id, forecast_date)
