WITH clocks AS (
    SELECT city, forecast_date,
        try_strptime(regexp_extract(COLUMNS('sunrise|sunset'), '^(0[1-9]|1[0-2]):\d\d [AP]M$'), '%I:%M %p')
    FROM weather_forecast
    QUALIFY row_number() OVER (PARTITION BY city, forecast_date ORDER BY fetched_at, fetch_id, day_idx) = 1
)
SELECT city, forecast_date,
    CAST(60 * hour(sunrise) + minute(sunrise) AS INTEGER) AS sunrise_minute,
    CAST(60 * hour(sunset) + minute(sunset) AS INTEGER) AS sunset_minute,
    sunset_minute - sunrise_minute + if(sunset_minute < sunrise_minute, 1440, 0) AS daylight_minutes
FROM clocks
