-- The rows of climate_clusters, apart from the cluster.
SELECT location_id,
    count(*) FILTER (weather_category = 'Hot') / count(*) AS hot_share,
    count(*) FILTER (weather_category = 'Mild') / count(*) AS mild_share,
    count(*) FILTER (weather_category = 'Rainy') / count(*) AS rainy_share,
    count(*) FILTER (weather_category = 'Freezing') / count(*) AS freezing_share
FROM weather_data
WHERE weather_category IN ('Hot', 'Mild', 'Rainy', 'Freezing')
GROUP BY location_id
HAVING count(*) >= 28
