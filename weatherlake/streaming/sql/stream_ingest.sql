-- uses: fetch_outcomes
SELECT fetch_id, city, outcome, CAST(outcome = 'stored' AS BIGINT) AS observations, forecasts, temp_c
FROM fetch_outcomes
