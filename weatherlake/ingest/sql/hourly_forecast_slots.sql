-- uses: payload_numbers extracted_forecasts
SELECT fetch_id, day_idx, slot_idx, city, forecast_date,
    max(value) FILTER (field = 'tempC') AS temp_c,
    CAST(max(value) FILTER (field = 'hourly_humidity') AS BIGINT) AS humidity,
    max(value) FILTER (field = 'precipMM') AS rain_mm
FROM payload_numbers JOIN extracted_forecasts USING (fetch_id, day_idx)
WHERE slot_idx IS NOT NULL
GROUP BY ALL
