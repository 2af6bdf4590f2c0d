-- uses: dated_readings
WITH metrics AS (
    SELECT fetch_id, country, unnest(range(4)) AS place,
        unnest(['temp_c', 'humidity', 'wind_speed_kmh', 'feels_like_c']) AS metric,
        unnest([temp_c, humidity, wind_speed_kmh, feels_like_c]) AS value
    FROM dated_readings
)
SELECT a.country, a.metric AS metric_a, b.metric AS metric_b, count(a.value + b.value) AS pairs,
    nullif(corr(a.value, b.value), CAST('NaN' AS DOUBLE)) AS correlation
FROM metrics AS a JOIN metrics AS b ON a.fetch_id = b.fetch_id AND a.place < b.place
GROUP BY ALL
