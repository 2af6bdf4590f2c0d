-- uses: snapshot
SELECT CAST(row_number() OVER (ORDER BY temp_c DESC, place) AS INTEGER) AS city_rank, city, temp_c
FROM snapshot
QUALIFY city_rank <= 5
