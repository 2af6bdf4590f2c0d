SELECT CAST(2 * floor(temp_c / 2) AS INTEGER) AS temp_from,
    CAST(least(humidity - humidity % 5, 95) AS INTEGER) AS humidity_from,
    count(*) AS readings, count(DISTINCT city) AS cities, avg(coalesce(wind_speed_kmh, 10)) AS mean_wind_kmh
FROM weather_current
WHERE humidity IS NOT NULL
GROUP BY temp_from, humidity_from
