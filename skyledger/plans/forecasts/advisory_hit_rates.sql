WITH outcomes AS (
    SELECT rule_name, lead_days, sign(value - bound) = side AS warned,
        sign(observed - bound) = side AS happened
    FROM $forecast_pairs JOIN (VALUES
        ('temperature_2m_min', 'frost', 32, -1),
        ('temperature_2m_max', 'heat', 88, 1),
        ('precipitation_sum', 'wet_road', 0.1, 1)) AS rules (measure_name, rule_name, bound, side)
        USING (measure_name)
)
SELECT rule_name, lead_days,
    count(*) FILTER (warned AND happened) AS hits,
    count(*) FILTER (NOT warned AND happened) AS misses,
    count(*) FILTER (warned AND NOT happened) AS false_alarms,
    count(*) FILTER (NOT warned AND NOT happened) AS correct_negatives,
    hits / nullif(hits + misses, 0) AS hit_rate,
    false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio
FROM outcomes
GROUP BY rule_name, lead_days
