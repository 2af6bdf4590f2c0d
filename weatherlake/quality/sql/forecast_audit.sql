WITH verdicts AS (
    SELECT fetch_id, day_idx, city, forecast_date,
        least(min_temp_c, avg_temp_c, max_temp_c) < -60 OR greatest(min_temp_c, avg_temp_c, max_temp_c) > 65
            AS temp_range,
        avg_humidity NOT BETWEEN 0 AND 100 AS humidity_range,
        min_temp_c > max_temp_c AS min_above_max,
        avg_temp_c < min_temp_c OR avg_temp_c > max_temp_c AS mean_outside,
        day_idx > min(day_idx) OVER (PARTITION BY fetch_id, forecast_date) AS repeated_date
    FROM weather_forecast
)
SELECT fetch_id, day_idx, rule, city, forecast_date
FROM verdicts UNPIVOT (broken FOR rule IN (temp_range, humidity_range, min_above_max, mean_outside, repeated_date))
WHERE broken
