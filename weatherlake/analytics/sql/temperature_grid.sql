-- uses: placed_cities
WITH nodes AS (
    SELECT CAST(lat_idx AS INTEGER) AS lat_idx, CAST(unnest(range(-360, 360)) AS INTEGER) AS lon_idx
    FROM range(-179, 180) AS parallels(lat_idx)
), distances AS (
    SELECT lat_idx, lon_idx, temp_c,
        2 * 6371 * asin(least(1, sqrt(
            sin((radians(lat_idx / 2) - lat) / 2) ** 2
            + cos(lat) * cos(radians(lat_idx / 2)) * sin((radians(lon_idx / 2) - lon) / 2) ** 2))) AS km
    FROM placed_cities JOIN nodes ON lat_idx / 2 BETWEEN degrees(lat) - 1 AND degrees(lat) + 1
)
SELECT lat_idx, lon_idx, count(*) AS cities, weighted_avg(temp_c, 1 / greatest(km, 1) ** 2) AS temp_c
FROM distances
WHERE km <= 75
GROUP BY lat_idx, lon_idx
