-- uses: scan_forecast
SELECT * FROM scan_forecast
QUALIFY row_number() OVER (PARTITION BY city, forecast_date ORDER BY fetched_at, fetch_id, day_idx) = 1
