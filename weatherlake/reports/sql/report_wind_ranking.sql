-- uses: snapshot
SELECT row_number() OVER (ORDER BY wind_speed_kmh NULLS LAST, place) AS city_rank, city, wind_speed_kmh FROM snapshot
