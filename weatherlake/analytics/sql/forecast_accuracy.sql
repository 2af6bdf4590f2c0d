-- uses: daily_means
SELECT lead_days, count(*) AS forecasts, count(DISTINCT city) AS cities,
    avg(miss) AS bias_c, avg(abs(miss)) AS mae_c, sqrt(avg(miss ** 2)) AS rmse_c
FROM (
    SELECT f.city, CAST(forecast_date - CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS lead_days,
        avg_temp_c - mean_temp_c AS miss
    FROM weather_forecast AS f JOIN daily_means AS d ON d.city = f.city AND obs_date = forecast_date
    WHERE avg_temp_c BETWEEN -60 AND 65
)
GROUP BY lead_days
