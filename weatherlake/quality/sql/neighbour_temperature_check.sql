WITH kept AS (
    SELECT fetch_id, city, fetched_at, temp_c, radians(latitude) AS lat, radians(longitude) AS lon
    FROM weather_current
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
    QUALIFY row_number() OVER (PARTITION BY city, fetched_at ORDER BY fetch_id) = 1
)
SELECT a.fetch_id, a.city, a.temp_c, count(*) AS neighbours, median(b.temp_c) AS median_temp_c,
    abs(a.temp_c - median(b.temp_c)) > 10 AS suspect
FROM kept AS a JOIN kept AS b ON a.fetched_at = b.fetched_at AND a.city <> b.city
WHERE 2 * 6371 * asin(least(1, sqrt(
    sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= 50
GROUP BY a.fetch_id, a.city, a.temp_c
HAVING count(*) >= 2
