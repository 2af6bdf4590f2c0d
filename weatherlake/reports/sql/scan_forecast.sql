SELECT city, forecast_date, fetch_id, day_idx, fetched_at, max_temp_c, min_temp_c, avg_temp_c, avg_humidity,
    total_rain_mm
FROM weather_forecast
