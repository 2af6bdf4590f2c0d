-- uses: snapshot
SELECT city,
    unnest(['temp_c', 'humidity', 'wind_speed_kmh', 'feels_like_c']) AS metric,
    unnest([1, 2, 3, 4]) AS metric_ord,
    unnest([temp_c, humidity, wind_speed_kmh, feels_like_c]) AS value
FROM snapshot
