WITH fetches AS (
    SELECT *, CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS fetch_date,
        max(fetched_at) FILTER (reason IS NULL) OVER (PARTITION BY location_id) AS last_good
    FROM $screened_payloads
)
SELECT location_id, count(payload_id) AS fetches,
    count(payload_id) FILTER (reason IS NULL) AS accepted_fetches,
    max(last_good) AS last_accepted_at,
    count(reason) FILTER (last_good IS NULL OR fetched_at > last_good) AS failures_since,
    CAST(21 - count(DISTINCT fetch_date) FILTER (
        reason IS NULL AND fetch_date BETWEEN '2025-04-01' AND '2025-04-21') AS INT) AS days_missed,
    count(*) FILTER (reason IS NULL AND fetch_date >= '2025-04-21') = 0 AS is_stale
FROM fetches FULL JOIN locations USING (location_id)
GROUP BY location_id
