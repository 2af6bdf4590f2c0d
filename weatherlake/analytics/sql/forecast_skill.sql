-- uses: daily_means
WITH forecasts AS (
    SELECT *, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS made_on
    FROM weather_forecast
    WHERE avg_temp_c BETWEEN -60 AND 65
)
SELECT CAST(forecast_date - made_on AS INTEGER) AS lead_days, count(*) AS forecasts,
    avg(abs(avg_temp_c - outcome.mean_temp_c)) AS mae_c,
    avg(abs(day_before.mean_temp_c - outcome.mean_temp_c)) AS persistence_mae_c,
    1 - mae_c / nullif(persistence_mae_c, 0) AS skill
FROM forecasts
JOIN daily_means AS outcome ON outcome.city = forecasts.city AND outcome.obs_date = forecast_date
JOIN daily_means AS day_before ON day_before.city = forecasts.city AND day_before.obs_date = made_on - 1
WHERE forecast_date >= made_on
GROUP BY lead_days
