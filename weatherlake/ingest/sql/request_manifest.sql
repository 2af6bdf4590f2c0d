SELECT city_ord, city,
    'https://example.invalid/' || city || '?format=j1' AS url,
    TIMESTAMPTZ '2024-07-03 00:00:00+00' AS fetched_at,
    epoch_ns(fetched_at) + row_number() OVER (ORDER BY city_ord) - 1 AS fetch_id
FROM locations
