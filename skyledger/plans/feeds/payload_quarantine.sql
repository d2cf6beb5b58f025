SELECT payload_id, location_id, fetched_at, reason FROM $screened_payloads WHERE reason IS NOT NULL
