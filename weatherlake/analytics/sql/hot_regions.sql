-- uses: placed_cities city_distances
WITH RECURSIVE reached AS (
    SELECT city, temp_c, city AS member FROM placed_cities WHERE temp_c >= 30
    UNION
    SELECT reached.city, temp_c, neighbour
    FROM reached JOIN city_distances AS link ON link.city = member
    WHERE distance_km <= 50 AND neighbour_temp_c >= 30
)
SELECT reached.city, reached.temp_c, first(member ORDER BY m.temp_c DESC, m.place) AS region_city,
    count(*) AS region_size, avg(m.temp_c) AS region_mean_c
FROM reached JOIN placed_cities AS m ON m.city = member
GROUP BY reached.city, reached.temp_c
