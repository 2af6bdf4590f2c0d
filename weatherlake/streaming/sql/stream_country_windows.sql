-- uses: valid_observations
SELECT coalesce(country, '') AS country,
    (time_bucket(INTERVAL 6 HOURS, fetched_at AT TIME ZONE 'UTC') - to_hours(earlier)) AT TIME ZONE 'UTC'
        AS window_start,
    count(*) AS readings, min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c, avg(temp_c) AS mean_temp_c
FROM (SELECT *, unnest([0, 6, 12, 18]) AS earlier FROM valid_observations)
GROUP BY ALL
