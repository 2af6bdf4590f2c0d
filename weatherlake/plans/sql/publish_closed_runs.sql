-- uses: ingest_landed_files
SELECT fetched_at, published, payloads,
    if(published, observations_stored, 0) AS visible_observations,
    if(published, forecasts_stored, 0) AS visible_forecasts
FROM (
    SELECT *, fetched_at NOT IN (SELECT fetched_at FROM crawl_runs WHERE closed_at IS NULL) AS published
    FROM ingest_landed_files
)
