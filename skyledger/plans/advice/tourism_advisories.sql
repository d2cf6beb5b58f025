WITH best AS (
    SELECT location_id, string_agg(strftime(forecast_date, '%b %d'), ', ' ORDER BY day_rank)
        AS dates
    FROM $top_outdoor_days
    GROUP BY location_id
)
SELECT location_id, 'tourism' AS audience, 1 AS seq, 'Best days for sightseeing' AS label,
    dates || ' (score 80+)' AS detail
FROM best
UNION ALL
SELECT location_id, 'tourism', 2, 'Parks and gardens', dates || ' : ideal outdoor conditions'
FROM best
UNION ALL
SELECT location_id, 'tourism', 3, 'Airports', 'Low weather delays on best days' FROM best
UNION ALL
SELECT location_id, 'tourism', 4, 'Days to stay indoors',
    array_to_string(list(strftime(forecast_date, '%b %d') ORDER BY forecast_date)[1:2], ', ')
        || ' : indoor activities recommended'
FROM $outdoor_scores
WHERE is_avoid AND forecast_date IS NOT NULL
GROUP BY location_id
UNION ALL
SELECT location_id, 'tourism', 5, 'Longest good weather streak',
    streak_days || ' consecutive days with score 70+'
FROM $longest_good_streak
WHERE streak_days > 0
