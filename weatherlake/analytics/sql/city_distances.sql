-- uses: placed_cities
SELECT a.city, b.city AS neighbour,
    2 * 6371 * asin(least(1, sqrt(
        sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS distance_km,
    b.temp_c AS neighbour_temp_c
FROM placed_cities AS a JOIN placed_cities AS b ON a.city <> b.city
