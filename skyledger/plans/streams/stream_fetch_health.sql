SELECT to_timestamp(3600 * floor(epoch(payloads.fetched_at) / 3600)) AS hour_start,
    count(*) AS deliveries,
    count(DISTINCT payload_id) AS fetches,
    count(DISTINCT payload_id) FILTER (http_status IS NULL) AS no_response,
    count(DISTINCT payload_id) FILTER (http_status >= 400) AS http_errors,
    count(DISTINCT payload_id) FILTER (http_status < 400 AND reason IS NOT NULL) AS malformed,
    count(DISTINCT payload_id) FILTER (reason IS NULL) AS accepted
FROM payloads JOIN $screened_payloads USING (payload_id)
GROUP BY hour_start
