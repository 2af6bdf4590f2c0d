-- Each city's newest observation, and its place in snapshot order.
SELECT *, row_number() OVER (ORDER BY fetched_at DESC, fetch_id) AS place
FROM (
    SELECT * FROM weather_current
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, fetch_id) = 1
)
