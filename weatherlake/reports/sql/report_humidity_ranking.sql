-- uses: snapshot
SELECT row_number() OVER (ORDER BY humidity NULLS LAST, place) AS city_rank, city, humidity, humidity || '%' AS label
FROM snapshot
