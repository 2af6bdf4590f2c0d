WITH silences AS (
    SELECT city, fetched_at,
        (epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY city ORDER BY fetched_at)) / 3600e6
            AS hours
    FROM weather_current
)
SELECT city, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS readings
FROM (SELECT *, count(*) FILTER (hours > 30) OVER (PARTITION BY city ORDER BY fetched_at) AS session FROM silences)
GROUP BY city, session
