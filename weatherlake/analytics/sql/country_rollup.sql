-- uses: dated_readings
WITH cities AS (
    SELECT ['country_week', 'country', 'week', 'all'][grouping(country, week_start) + 1] AS grain, country, week_start,
        count(*) AS readings, min(temp_c) AS low, max(temp_c) AS high, avg(temp_c) AS mean
    FROM (SELECT *, CAST(date_trunc('week', obs_date) AS DATE) AS week_start FROM dated_readings)
    GROUP BY city, CUBE (country, week_start)
)
SELECT grain, country, week_start, CAST(sum(readings) AS BIGINT) AS readings, count(*) AS cities,
    min(low) AS min_temp_c, max(high) AS max_temp_c, avg(mean) AS mean_temp_c
FROM cities
GROUP BY grain, country, week_start
