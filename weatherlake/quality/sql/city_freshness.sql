SELECT *, CASE WHEN age_hours IS NULL THEN 'never' WHEN age_hours > 48 THEN 'stale' ELSE 'fresh' END AS status
FROM (
    SELECT city, city IN (SELECT city FROM locations) AS listed, max(fetched_at) AS last_observed_at,
        ((SELECT epoch_us(max(fetched_at)) FROM weather_current) - epoch_us(max(fetched_at))) / 3600e6 AS age_hours
    FROM (SELECT city FROM locations UNION SELECT city FROM weather_current) LEFT JOIN weather_current USING (city)
    GROUP BY city
)
