-- uses: dated_readings
WITH highs AS (
    SELECT * FROM dated_readings
    QUALIFY row_number() OVER (PARTITION BY country, obs_date, city ORDER BY temp_c DESC, fetched_at DESC, fetch_id) = 1
)
SELECT country, obs_date, CAST(row_number() OVER hottest AS INTEGER) AS city_rank, city, temp_c, fetch_id
FROM highs
WINDOW hottest AS (PARTITION BY country, obs_date ORDER BY temp_c DESC, fetched_at DESC, fetch_id)
QUALIFY city_rank <= 5
