WITH readings AS (
    SELECT coalesce(country, '') AS country, city, temp_c,
        CAST(hour((fetched_at AT TIME ZONE 'UTC') + to_seconds(floor(longitude * 240))) AS INTEGER) AS solar_hour
    FROM weather_current
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
), city_hours AS (
    SELECT country, city, solar_hour, count(*) AS readings, avg(temp_c - city_mean) AS departure
    FROM (SELECT *, avg(temp_c) OVER (PARTITION BY country, city) AS city_mean FROM readings)
    GROUP BY country, city, solar_hour
)
SELECT country, solar_hour, count(*) AS cities, CAST(sum(readings) AS BIGINT) AS readings, avg(departure) AS departure_c
FROM (SELECT * FROM city_hours QUALIFY count(*) OVER (PARTITION BY country, city) > 1)
GROUP BY country, solar_hour
