WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY fetched_at, fetch_id) AS place,
        row_number() OVER (PARTITION BY city, country, latitude, longitude ORDER BY fetched_at, fetch_id) AS visit
    FROM weather_current
    WHERE country IS NOT NULL AND abs(latitude) + abs(longitude) > 0
)
SELECT city, CAST(row_number() OVER versions AS INTEGER) AS version, country, latitude, longitude,
    min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER versions AS valid_to, count(*) AS readings
FROM numbered
GROUP BY city, country, latitude, longitude, place - visit
WINDOW versions AS (PARTITION BY city ORDER BY min(place))
