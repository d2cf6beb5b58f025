WITH numbered AS (
    SELECT location_id, rule_name, forecast_date, forecast_date
        - CAST(dense_rank() OVER (
            PARTITION BY location_id, rule_name ORDER BY forecast_date) AS INT)
        AS spell
    FROM $rule_days
    WHERE rule_name IN ('heat', 'frost', 'wet_road', 'planting')
)
SELECT location_id, rule_name, min(forecast_date) AS start_date, max(forecast_date) AS end_date,
    CAST(end_date - start_date + 1 AS INT) AS spell_days
FROM numbered
GROUP BY location_id, rule_name, spell
