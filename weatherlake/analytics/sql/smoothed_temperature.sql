-- uses: daily_means
SELECT city, obs_date, mean_temp_c, lag(smoothed_c) OVER (PARTITION BY city ORDER BY obs_date) AS expected_c, smoothed_c
FROM (
    SELECT *, list_reduce(
        list(mean_temp_c) OVER (PARTITION BY city ORDER BY obs_date), lambda expected, mean: 0.3 * mean + 0.7 * expected
    ) AS smoothed_c
    FROM daily_means
)
