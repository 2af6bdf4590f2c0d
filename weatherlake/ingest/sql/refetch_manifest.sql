SELECT *
FROM (
    SELECT city, fetch_id, url, fetched_at, error,
        max(fetched_at) FILTER (error IS NULL) OVER (PARTITION BY city) AS last_answered_at
    FROM payloads
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
WHERE regexp_full_match(error, 'HTTP (408|429|500|502|503|504)') OR NOT regexp_full_match(error, 'HTTP \d{3}')
