SELECT city, fetch_id, day_idx, fetched_at, forecast_date, min_temp_c, avg_temp_c, max_temp_c, avg_humidity,
    total_rain_mm
FROM weather_forecast
WHERE city IN (SELECT city FROM locations)
QUALIFY fetch_id = first_value(fetch_id) OVER (PARTITION BY city ORDER BY fetched_at DESC, fetch_id DESC)
