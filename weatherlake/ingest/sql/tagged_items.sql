-- uses: extracted_observations extracted_forecasts
SELECT fetch_id, 0 AS item_idx, 'current' AS item_type, city, fetched_at, * EXCLUDE (fetch_id, city, fetched_at, reason)
FROM extracted_observations
UNION ALL BY NAME
SELECT day_idx + 1 AS item_idx, 'forecast' AS item_type, date_text AS forecast_date,
    * EXCLUDE (day_idx, date_text, forecast_date)
FROM extracted_forecasts
