SELECT lead_days, CAST(least(10 * floor(value / 10), 90) AS INT) AS probability_bin,
    count(*) AS pair_count, avg(value) AS mean_probability,
    100 * count(*) FILTER (observed > 0) / count(*) AS wet_percent
FROM $rain_pairs
GROUP BY ALL
