WITH points AS (
    SELECT CAST(unnest(range(16)) AS INTEGER) AS point_idx,
        unnest(string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW', ' ')) AS wind_direction
), cities AS (
    SELECT city, count(*) AS total FROM weather_current JOIN points USING (wind_direction) GROUP BY city
)
SELECT city, point_idx, wind_direction, count(fetch_id) AS readings, count(fetch_id) / total AS share,
    avg(wind_speed_kmh) AS mean_wind_kmh, max(wind_speed_kmh) AS max_wind_kmh,
    row_number() OVER (PARTITION BY city ORDER BY count(fetch_id) DESC, point_idx) = 1 AS prevailing
FROM (SELECT * FROM cities, points) LEFT JOIN weather_current USING (city, wind_direction)
GROUP BY city, total, point_idx, wind_direction
