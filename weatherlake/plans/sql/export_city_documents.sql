-- uses: latest_per_city first_forecast_per_date
SELECT
    city,
    count(forecast_date) OVER (PARTITION BY city ORDER BY forecast_date)::INT AS point_idx,
    latest_per_city.fetched_at AS observed_at,
    temp_c,
    weather_desc,
    forecast_date,
    min_temp_c,
    avg_temp_c,
    max_temp_c
FROM latest_per_city
FULL JOIN first_forecast_per_date USING (city)
