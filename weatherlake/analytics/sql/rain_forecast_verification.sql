SELECT
    *,
    hits / nullif(hits + misses, 0) AS detection_rate,
    false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio
FROM (
    SELECT
        (forecast_date - (fetched_at AT TIME ZONE 'UTC')::DATE)::INT AS lead_days,
        count(*) FILTER (total_rain_mm > 0 AND wet) AS hits,
        count(*) FILTER (total_rain_mm > 0 AND NOT wet) AS false_alarms,
        count(*) FILTER (total_rain_mm <= 0 AND wet) AS misses,
        count(*) FILTER (total_rain_mm <= 0 AND NOT wet) AS correct_dry
    FROM weather_forecast
    JOIN (
        SELECT
            city,
            (fetched_at AT TIME ZONE 'UTC')::DATE AS forecast_date,
            bool_or(coalesce(regexp_matches(weather_desc, '[rR][aA][iI][nN]'), false)) AS wet
        FROM weather_current
        GROUP BY ALL
    ) USING (city, forecast_date)
    WHERE total_rain_mm IS NOT NULL
    GROUP BY ALL
)
