-- uses: snapshot_metrics
SELECT city, ['Temp (°C)', 'Humidity (%)', 'Wind (km/h)', 'Feels Like (°C)'][metric_ord] AS metric, metric_ord, value,
    (value - min(value) OVER alike) / nullif(max(value) OVER alike - min(value) OVER alike, 0) AS normalised,
    printf('%.1f', value) AS label
FROM snapshot_metrics
WINDOW alike AS (PARTITION BY metric_ord)
