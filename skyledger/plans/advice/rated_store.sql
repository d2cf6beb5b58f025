-- The primary store with positions, scores and rule flags.
WITH days AS (SELECT * FROM $ordered_series)
SELECT * FROM $rated_days
