-- uses: parsed_payloads
SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, count(*) AS payloads,
    count(*) FILTER (failure = 'request_failed') AS request_failed,
    count(*) FILTER (failure = 'bad_json') AS bad_json,
    count(failure) / count(*) AS failure_rate
FROM parsed_payloads
GROUP BY window_start
