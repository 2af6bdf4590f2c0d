-- uses: snapshot
SELECT row_number() OVER (ORDER BY temp_c, place) AS city_rank, city, temp_c,
    printf('%.1f °C', temp_c) AS label, avg(temp_c) OVER () AS mean_temp_c
FROM snapshot
