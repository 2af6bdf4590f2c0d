-- uses: dated_readings
SELECT city, obs_date, count(*) AS readings, avg(temp_c) AS mean_temp_c, max(temp_c) AS high
FROM dated_readings
GROUP BY city, obs_date
