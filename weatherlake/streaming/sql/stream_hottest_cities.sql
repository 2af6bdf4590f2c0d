-- uses: snapshot
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY temp_c DESC, place) AS INTEGER) AS city_rank,
    city, temp_c, fetched_at
FROM (SELECT * REPLACE (coalesce(country, '') AS country) FROM snapshot)
QUALIFY city_rank <= 5
