-- uses: snapshot_metrics
SELECT metric, count(city) AS cities, count(value) AS filled,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM unnest(['temp_c', 'humidity', 'wind_speed_kmh', 'feels_like_c']) AS metrics(metric)
    LEFT JOIN snapshot_metrics USING (metric)
GROUP BY metric
