WITH days AS (
    SELECT * FROM $cleaned_payloads
    WHERE forecast_date >= CAST(make_timestamp(epoch_us(fetched_at)) AS DATE)
)
SELECT location_id, forecast_date, rule_name, min(fetched_at) AS first_raised_at,
    max(fetched_at) AS last_raised_at
FROM $rated_days UNPIVOT (met FOR rule_name IN (frost, heat, traffic_risk, wet_road))
WHERE met
GROUP BY ALL
