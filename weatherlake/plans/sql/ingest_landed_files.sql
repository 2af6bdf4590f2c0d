-- uses: fetch_outcomes
SELECT fetched_at, count(*) AS payloads,
    count(*) FILTER (outcome = 'request_failed') AS request_failed,
    count(*) FILTER (outcome = 'bad_json') AS bad_json,
    count(*) FILTER (outcome = 'stored') AS observations_stored,
    count(*) FILTER (outcome = 'rejected') AS observations_rejected,
    CAST(sum(forecasts) AS BIGINT) AS forecasts_stored,
    CAST(sum(undated) AS BIGINT) AS forecasts_set_aside
FROM fetch_outcomes
GROUP BY fetched_at
