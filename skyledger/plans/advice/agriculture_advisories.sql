WITH totals AS (SELECT * FROM $rule_match_counts),
listed AS (
    SELECT location_id, rule_name,
        string_agg(strftime(forecast_date, '%b %d'), ', ' ORDER BY match_no) AS dates
    FROM $rule_days
    WHERE shown
    GROUP BY location_id, rule_name
)
SELECT location_id, 'agriculture' AS audience, 1 AS seq,
    if(dates IS NULL, 'No frost risk detected', 'Frost risk : protect crops') AS label,
    coalesce(dates, 'All temps above 32F this period') AS detail
FROM totals LEFT JOIN (SELECT * FROM listed WHERE rule_name = 'frost') USING (location_id)
UNION ALL
SELECT location_id, 'agriculture', 2,
    if(good_rainfall, 'Good rainfall this period', 'Low rainfall : irrigation recommended'),
    total_rainfall || ' inches total'
FROM totals
UNION ALL
SELECT location_id, 'agriculture', 3, 'Optimal planting window', dates
FROM listed
WHERE rule_name = 'planting'
