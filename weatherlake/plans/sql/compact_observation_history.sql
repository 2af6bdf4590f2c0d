-- uses: dated_readings
SELECT obs_date, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after, count(DISTINCT city) AS cities,
    sum(temp_c) FILTER (kept) AS temp_sum
FROM (SELECT *, fetch_id = min(fetch_id) OVER (PARTITION BY city, fetched_at) AS kept FROM dated_readings)
GROUP BY obs_date
