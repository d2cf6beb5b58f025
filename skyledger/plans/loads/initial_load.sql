SELECT * EXCLUDE (fetched_at) FROM $first_batch_versions
