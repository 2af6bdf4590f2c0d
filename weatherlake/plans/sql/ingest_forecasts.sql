-- uses: extracted_forecasts
SELECT * EXCLUDE (date_text) FROM extracted_forecasts WHERE forecast_date IS NOT NULL
