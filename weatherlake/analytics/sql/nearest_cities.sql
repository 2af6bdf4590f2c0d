-- uses: city_distances
SELECT city, CAST(row_number() OVER nearest AS INTEGER) AS neighbour_rank, neighbour, distance_km, neighbour_temp_c
FROM city_distances
WINDOW nearest AS (PARTITION BY city ORDER BY round(distance_km * 1000), neighbour)
QUALIFY neighbour_rank <= 3
