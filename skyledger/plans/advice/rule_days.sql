SELECT location_id, rule_name,
    row_number() OVER (PARTITION BY location_id, rule_name ORDER BY forecast_date) AS match_no,
    forecast_date,
    CASE WHEN rule_name IN ('traffic_risk', 'best_commute', 'wet_road') THEN match_no <= 3
        WHEN rule_name = 'planting' THEN match_no <= 4
        ELSE rule_name = 'frost' END AS shown
FROM $rated_store
UNPIVOT (met FOR rule_name IN (
    traffic_risk, best_commute, wet_road, heat, frost, planting, no_irrigation))
WHERE met AND forecast_date IS NOT NULL
