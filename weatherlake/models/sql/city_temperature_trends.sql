SELECT city, count(*) AS readings,
    CASE WHEN max(days) > 0 THEN regr_intercept(temp_c, days) END AS start_temp_c,
    CASE WHEN max(days) > 0 THEN regr_slope(temp_c, days) END AS slope_c_per_day,
    CASE WHEN max(days) > 0 AND min(temp_c) < max(temp_c) THEN regr_r2(temp_c, days) END AS r_squared
FROM (
    SELECT *, (epoch_us(fetched_at) - min(epoch_us(fetched_at)) OVER (PARTITION BY city)) / 86400e6 AS days
    FROM weather_current
)
GROUP BY city
