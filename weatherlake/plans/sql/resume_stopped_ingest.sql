-- uses: fetch_outcomes
SELECT city, count(temp_c) AS observations, CAST(sum(forecasts) AS BIGINT) AS forecasts, count(*) AS fetches,
    max(fetched_at) AS last_fetched_at
FROM fetch_outcomes
WHERE outcome = 'stored' OR forecasts > 0
GROUP BY city
