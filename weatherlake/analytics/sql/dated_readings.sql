-- The observations with their UTC date, and a blank for an unknown country.
SELECT * REPLACE (coalesce(country, '') AS country), CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS obs_date
FROM weather_current
