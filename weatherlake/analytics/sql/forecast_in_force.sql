-- uses: dated_readings
SELECT o.fetch_id, o.city, temp_c, f.fetch_id AS forecast_fetch_id, min_temp_c, max_temp_c,
    CASE WHEN min_temp_c + max_temp_c IS NOT NULL THEN temp_c BETWEEN min_temp_c AND max_temp_c END AS in_band
FROM dated_readings AS o
    LEFT JOIN weather_forecast AS f ON f.city = o.city AND forecast_date = obs_date AND f.fetched_at < o.fetched_at
QUALIFY row_number() OVER (PARTITION BY o.fetch_id ORDER BY f.fetched_at DESC, f.fetch_id DESC, day_idx DESC) = 1
