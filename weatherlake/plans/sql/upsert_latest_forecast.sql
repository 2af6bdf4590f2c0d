-- uses: last_forecast_per_date valid_forecasts
SELECT city, forecast_date, fetch_id, fetched_at, min_temp_c, avg_temp_c, max_temp_c, avg_humidity, total_rain_mm,
    CASE
        WHEN item_id IS NULL THEN 'kept'
        WHEN bool_or(item_id IS NULL) OVER (PARTITION BY city, forecast_date) THEN 'updated'
        ELSE 'inserted'
    END AS change
FROM (SELECT * FROM last_forecast_per_date UNION ALL BY NAME SELECT * FROM valid_forecasts)
QUALIFY row_number() OVER (
    PARTITION BY city, forecast_date
    ORDER BY fetched_at DESC, fetch_id DESC, day_idx DESC NULLS LAST, item_id NULLS FIRST
) = 1
