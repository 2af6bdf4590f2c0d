SELECT fetch_id, city, fetched_at, temp_c,
    lag(temp_c) OVER timeline AS previous_temp_c, lead(temp_c) OVER timeline AS next_temp_c
FROM weather_current
WINDOW timeline AS (PARTITION BY city ORDER BY fetched_at, fetch_id)
QUALIFY (temp_c - previous_temp_c >= 20 AND temp_c - next_temp_c >= 20)
    OR (previous_temp_c - temp_c >= 20 AND next_temp_c - temp_c >= 20)
