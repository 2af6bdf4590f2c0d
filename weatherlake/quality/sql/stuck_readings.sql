WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY city ORDER BY fetched_at, fetch_id) - row_number() OVER (
            PARTITION BY city, temp_c, humidity, wind_speed_kmh, pressure_mb ORDER BY fetched_at, fetch_id
        ) AS stretch
    FROM weather_current
)
SELECT first(fetch_id ORDER BY fetched_at, fetch_id) AS first_fetch_id, city,
    min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS readings, temp_c
FROM numbered
GROUP BY city, temp_c, humidity, wind_speed_kmh, pressure_mb, stretch
HAVING count(*) >= 3
