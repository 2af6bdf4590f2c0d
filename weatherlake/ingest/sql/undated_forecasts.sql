-- uses: extracted_forecasts
SELECT fetch_id, day_idx, city, fetched_at, date_text,
    CASE WHEN date_text IS NULL THEN 'missing_date' ELSE 'invalid_date' END AS reason
FROM extracted_forecasts
WHERE forecast_date IS NULL
