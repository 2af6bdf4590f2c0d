WITH stored AS (
    SELECT *
    FROM (SELECT DISTINCT fetched_at, city, true AS observed FROM weather_current)
        FULL JOIN (SELECT DISTINCT fetched_at, city, true AS predicted FROM weather_forecast) USING (fetched_at, city)
)
SELECT run_seq, fetched_at, closed_at IS NOT NULL AS closed,
    count(observed) AS cities_observed,
    count(predicted) AS cities_forecast,
    count(predicted) FILTER (observed IS NULL) AS forecast_only,
    count(observed) FILTER (predicted IS NULL) AS observed_only
FROM crawl_runs LEFT JOIN stored USING (fetched_at)
GROUP BY ALL
