WITH newest AS (
    SELECT location_id, payload_id FROM $screened_payloads
    WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id ORDER BY fetched_at DESC, payload_id DESC) = 1
), days AS (
    SELECT * FROM $cleaned_payloads
    WHERE forecast_date >= CAST(make_timestamp(epoch_us(fetched_at)) AS DATE)
)
SELECT location_id, payload_id, count(forecast_date) AS forecast_days,
    max(temperature_max) AS highest_temp, min(temperature_min) AS lowest_temp,
    CAST(coalesce(sum(exact_rain), 0) AS DOUBLE) AS total_rainfall,
    count(*) FILTER (frost) AS frost_days,
    count(*) FILTER (heat) AS heat_days,
    count(*) FILTER (traffic_risk) AS traffic_risk_days,
    first(forecast_date ORDER BY outdoor_score DESC, forecast_date) FILTER (outdoor_score >= 80)
        AS best_outdoor_date
FROM newest LEFT JOIN $rated_days USING (location_id, payload_id)
GROUP BY location_id, payload_id
