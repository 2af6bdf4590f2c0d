-- uses: daily_means
SELECT city, CAST(date_trunc('month', obs_date) AS DATE) AS month_start, count(*) AS days,
    sum(greatest(18 - mean_temp_c, 0)) AS heating_degree_days,
    sum(greatest(mean_temp_c - 18, 0)) AS cooling_degree_days
FROM daily_means
GROUP BY city, month_start
