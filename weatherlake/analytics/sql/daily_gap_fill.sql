-- uses: daily_means
WITH calendar AS (
    SELECT city, CAST(unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY)) AS DATE) AS obs_date
    FROM daily_means
    GROUP BY city
)
SELECT c.city, c.obs_date, if(a.obs_date = c.obs_date, a.readings, 0) AS readings,
    a.mean_temp_c + (b.mean_temp_c - a.mean_temp_c) * (c.obs_date - a.obs_date) / greatest(b.obs_date - a.obs_date, 1)
        AS mean_temp_c,
    a.obs_date <> c.obs_date AS filled
FROM calendar AS c
    ASOF JOIN daily_means AS a ON a.city = c.city AND c.obs_date >= a.obs_date
    ASOF JOIN daily_means AS b ON b.city = c.city AND c.obs_date <= b.obs_date
