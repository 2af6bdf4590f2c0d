-- uses: latest_per_city first_forecast_per_date
SELECT
    history,
    (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date,
    count(*) FILTER (live) AS live_rows,
    count(*) FILTER (NOT live) AS archived_rows,
    count(DISTINCT city) FILTER (live) AS live_cities,
    sum(temperature) FILTER (live) AS live_temp_sum
FROM (
    SELECT *, shown OR fetched_at >= TIMESTAMPTZ '2024-06-12 00:00:00+00' AS live
    FROM (
        SELECT
            'weather_current' AS history, city, fetched_at, temp_c AS temperature,
            fetch_id IN (SELECT fetch_id FROM latest_per_city) AS shown
        FROM weather_current
        UNION ALL
        SELECT
            'weather_forecast', city, fetched_at, avg_temp_c,
            [fetch_id, day_idx] IN (SELECT [fetch_id, day_idx] FROM first_forecast_per_date)
        FROM weather_forecast
    )
)
GROUP BY ALL
