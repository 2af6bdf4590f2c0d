WITH timed AS (
    SELECT *, epoch_us(lead(fetched_at, 1, fetched_at) OVER timeline) - epoch_us(fetched_at) AS lasted
    FROM weather_current
    WINDOW timeline AS (PARTITION BY city ORDER BY fetched_at, fetch_id)
)
SELECT city, coalesce(nullif(lower(trim(weather_desc, ' ')), ''), 'unknown') AS description,
    count(*) AS readings, sum(least(lasted / 3600e6, 24)) AS duration_hours
FROM timed
GROUP BY city, description
