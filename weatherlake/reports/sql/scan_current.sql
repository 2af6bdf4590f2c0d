SELECT city, fetch_id, temp_c, feels_like_c, humidity, wind_speed_kmh, weather_desc, latitude, longitude, fetched_at
FROM weather_current
