-- uses: valid_forecasts
SELECT city, forecast_date, item_id, fetched_at, min_temp_c, avg_temp_c, max_temp_c
FROM valid_forecasts
QUALIFY row_number() OVER (
    PARTITION BY city, forecast_date ORDER BY fetched_at, fetch_id, day_idx NULLS FIRST, item_id
) = 1
