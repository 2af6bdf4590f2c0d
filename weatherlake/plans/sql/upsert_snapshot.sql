-- uses: snapshot valid_observations
SELECT city, fetch_id, fetched_at, temp_c, feels_like_c, humidity, wind_speed_kmh, weather_desc,
    CASE
        WHEN item_id IS NULL THEN 'kept'
        WHEN bool_or(item_id IS NULL) OVER (PARTITION BY city) THEN 'updated'
        ELSE 'inserted'
    END AS change
FROM (SELECT * FROM snapshot UNION ALL BY NAME SELECT * FROM valid_observations)
QUALIFY row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, fetch_id, item_id NULLS FIRST) = 1
