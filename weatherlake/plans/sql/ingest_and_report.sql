-- uses: ingest_observations ingest_forecasts
WITH observations AS (
    SELECT * FROM weather_current
    UNION ALL BY NAME
    SELECT * FROM ingest_observations WHERE fetch_id NOT IN (SELECT fetch_id FROM weather_current)
), forecasts AS (
    SELECT * FROM weather_forecast
    UNION ALL BY NAME
    SELECT * FROM ingest_forecasts WHERE fetch_id NOT IN (SELECT fetch_id FROM weather_forecast)
), newest AS (
    SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, fetch_id) = 1
), hottest AS (
    SELECT CAST(row_number() OVER (ORDER BY temp_c DESC, fetched_at DESC, fetch_id) AS INTEGER) AS city_rank,
        city, temp_c
    FROM newest
    QUALIFY city_rank <= 5
)
SELECT city_rank, city, temp_c, forecast_date, avg_temp_c, min_temp_c, max_temp_c
FROM hottest JOIN forecasts USING (city)
QUALIFY row_number() OVER (PARTITION BY city, forecast_date ORDER BY fetched_at, fetch_id, day_idx) = 1
