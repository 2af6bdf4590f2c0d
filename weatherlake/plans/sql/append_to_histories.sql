-- uses: valid_observations valid_forecasts
SELECT city,
    count(*) FILTER (observed) AS observations,
    count(*) FILTER (observed AND added) AS observations_added,
    count(*) FILTER (NOT observed) AS forecasts,
    count(*) FILTER (NOT observed AND added) AS forecasts_added
FROM (
    SELECT city, true AS observed, false AS added FROM weather_current
    UNION ALL SELECT city, false, false FROM weather_forecast
    UNION ALL SELECT city, true, true FROM valid_observations ANTI JOIN weather_current USING (fetch_id)
    UNION ALL SELECT city, false, true FROM valid_forecasts ANTI JOIN weather_forecast USING (fetch_id, day_idx)
        WHERE day_idx IS NOT NULL
    UNION ALL SELECT city, false, true FROM valid_forecasts ANTI JOIN weather_forecast USING (fetch_id, forecast_date)
        WHERE day_idx IS NULL
)
GROUP BY city
