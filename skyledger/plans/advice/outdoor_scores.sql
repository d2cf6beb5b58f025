SELECT location_id, forecast_date, outdoor_score, (outdoor_score >= 80) IS TRUE AS is_ideal,
    (outdoor_score < 40) IS TRUE AS is_avoid
FROM $rated_store
