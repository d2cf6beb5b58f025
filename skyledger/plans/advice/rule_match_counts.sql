SELECT location_id,
    count(*) FILTER (traffic_risk) AS traffic_risk_days,
    count(*) FILTER (best_commute) AS best_commute_days,
    count(*) FILTER (wet_road) AS wet_road_days,
    count(*) FILTER (heat) AS heat_days,
    count(*) FILTER (frost) AS frost_days,
    count(*) FILTER (planting) AS planting_days,
    count(*) FILTER (no_irrigation) AS no_irrigation_days,
    count(*) FILTER (outdoor_score >= 80) AS ideal_days,
    count(*) FILTER (outdoor_score < 40) AS avoid_days,
    CAST(coalesce(sum(exact_rain), 0) AS DOUBLE) AS total_rainfall,
    total_rainfall > 1 AS good_rainfall
FROM $rated_store
GROUP BY location_id
