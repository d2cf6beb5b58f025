SELECT location_id, 'traffic' AS audience, seq, label,
    string_agg(strftime(forecast_date, '%b %d'), ', ' ORDER BY match_no) AS detail
FROM $rule_days JOIN (VALUES
    ('traffic_risk', 1, 'High traffic risk days'),
    ('best_commute', 2, 'Best commute days'),
    ('wet_road', 3, 'Wet roads : allow extra time')) AS titles (rule_name, seq, label)
        USING (rule_name)
WHERE shown
GROUP BY location_id, seq, label
UNION ALL
SELECT location_id, 'traffic', 4, 'Heat advisory', heat_days || ' days : check tire pressure'
FROM $rule_match_counts
WHERE heat_days > 0
