-- uses: snapshot
SELECT *,
    100 + 1400 * (wind_filled - min(wind_filled) OVER ()) / (max(wind_filled) OVER () - min(wind_filled) OVER () + 1e-9)
        AS bubble_size
FROM (SELECT city, temp_c, humidity, coalesce(wind_speed_kmh, 10) AS wind_filled FROM snapshot)
