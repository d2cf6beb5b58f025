SELECT measure_name, lead_days, count(*) AS pair_count, avg(value - observed) AS bias,
    avg(abs(value - observed)) AS mae, sqrt(avg((value - observed) ** 2)) AS rmse
FROM $forecast_pairs
GROUP BY ALL
