-- uses: extracted_forecasts hourly_forecast_slots
WITH newest AS (
    SELECT city, forecast_date, fetch_id, day_idx, total_rain_mm
    FROM extracted_forecasts
    WHERE forecast_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city, forecast_date ORDER BY fetched_at DESC, fetch_id DESC, day_idx DESC
    ) = 1
)
SELECT newest.city, newest.forecast_date, fetch_id,
    CAST(count(rain_mm) AS INTEGER) AS slots,
    CAST(count(*) FILTER (rain_mm > 0) AS INTEGER) AS wet_slots,
    sum(rain_mm) AS day_rain_mm,
    total_rain_mm AS first_slot_mm
FROM newest LEFT JOIN hourly_forecast_slots USING (fetch_id, day_idx)
GROUP BY ALL
