-- uses: valid_observations
SELECT city, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS obs_date, count(*) AS readings,
    min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c, avg(temp_c) AS mean_temp_c,
    avg(humidity) AS mean_humidity, max(wind_speed_kmh) AS max_wind_kmh
FROM (
    SELECT * FROM weather_current
    UNION ALL BY NAME
    SELECT * FROM valid_observations ANTI JOIN weather_current USING (fetch_id)
)
GROUP BY city, obs_date
