-- The rows of a table `days` with their outdoor score, exact rain and a flag for each rule.
SELECT *,
    CASE WHEN precipitation_probability IS NOT NULL THEN CAST(greatest(0, least(100, round_even(
        100 - precipitation_probability * CAST(0.6 AS DOUBLE) + CASE
            WHEN temperature_max < 45 THEN -30
            WHEN temperature_max > 92 THEN -20
            WHEN temperature_max BETWEEN 65 AND 85 THEN 10
            ELSE 0 END, 0))) AS INT) END AS outdoor_score,
    TRY_CAST(precipitation_total AS DECIMAL(18, 2)) AS exact_rain,
    precipitation_probability >= 50 AS traffic_risk,
    precipitation_probability < 20 AND temperature_max < 90 AS best_commute,
    precipitation_total > 0.1 AS wet_road,
    temperature_max > 88 AS heat,
    temperature_min < 32 AS frost,
    temperature_max BETWEEN 50 AND 85 AND precipitation_probability < 40 AS planting,
    precipitation_total > 0.5 AS no_irrigation
FROM days
