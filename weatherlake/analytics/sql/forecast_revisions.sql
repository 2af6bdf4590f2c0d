WITH versions AS (
    SELECT *, row_number() OVER made AS version, abs(avg_temp_c - lag(avg_temp_c) OVER made) AS step
    FROM weather_forecast
    WHERE avg_temp_c IS NOT NULL
    WINDOW made AS (PARTITION BY city, forecast_date ORDER BY fetched_at, fetch_id, day_idx)
)
SELECT city, forecast_date, count(*) AS versions,
    arg_min(avg_temp_c, version) AS first_temp_c, arg_max(avg_temp_c, version) AS last_temp_c,
    count(*) FILTER (step <> 0) AS changes, max(step) AS largest_step_c
FROM versions
GROUP BY city, forecast_date
