WITH snapshots AS (
    SELECT run_seq, o.city, temp_c, o.fetched_at, fetch_id
    FROM crawl_runs AS r JOIN weather_current AS o ON o.fetched_at <= r.fetched_at
    QUALIFY row_number() OVER (PARTITION BY run_seq, city ORDER BY o.fetched_at DESC, fetch_id) = 1
)
SELECT run_seq, count(city) AS cities, avg(temp_c) AS mean_temp_c,
    first(city ORDER BY temp_c DESC, s.fetched_at DESC, fetch_id) AS hottest_city, max(temp_c) AS hottest_temp_c,
    first(city ORDER BY temp_c, s.fetched_at DESC, fetch_id) AS coolest_city, min(temp_c) AS coolest_temp_c
FROM crawl_runs LEFT JOIN snapshots AS s USING (run_seq)
GROUP BY run_seq
