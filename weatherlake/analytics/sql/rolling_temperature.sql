SELECT fetch_id, city, fetched_at, count(*) OVER recent AS readings, avg(temp_c) OVER recent AS mean_temp_c,
    min(temp_c) OVER recent AS min_temp_c, max(temp_c) OVER recent AS max_temp_c
FROM weather_current
WINDOW recent AS (
    PARTITION BY city ORDER BY fetched_at AT TIME ZONE 'UTC' RANGE BETWEEN INTERVAL 72 HOURS PRECEDING AND CURRENT ROW
)
