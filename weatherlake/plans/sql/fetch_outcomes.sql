-- uses: parsed_payloads ingest_observations extracted_forecasts
-- What a load makes of each distinct payload.
WITH days AS (
    SELECT fetch_id, count(forecast_date) AS dated, count(*) - count(forecast_date) AS undated
    FROM extracted_forecasts
    GROUP BY fetch_id
)
SELECT fetch_id, p.city, p.fetched_at, temp_c,
    coalesce(failure, if(temp_c IS NULL, 'rejected', 'stored')) AS outcome,
    coalesce(dated, 0) AS forecasts,
    coalesce(undated, 0) AS undated
FROM parsed_payloads AS p LEFT JOIN ingest_observations USING (fetch_id) LEFT JOIN days USING (fetch_id)
