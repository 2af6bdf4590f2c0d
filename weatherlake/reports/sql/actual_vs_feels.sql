-- uses: snapshot
SELECT place AS city_rank, city, temp_c, feels_like_c FROM snapshot
