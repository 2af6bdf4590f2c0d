-- uses: parsed_payloads
WITH attempts AS (
    SELECT city, fetch_id, fetched_at, failure,
        count(*) FILTER (failure IS NULL) OVER timeline AS successes_so_far,
        lead(fetched_at) OVER timeline AS next_at
    FROM parsed_payloads
    WINDOW timeline AS (PARTITION BY city ORDER BY fetched_at, fetch_id)
)
SELECT city, first(fetch_id ORDER BY fetched_at, fetch_id) AS first_fetch_id,
    min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at, count(*) AS failures,
    last(next_at ORDER BY fetched_at, fetch_id) AS recovered_at
FROM attempts
WHERE failure IS NOT NULL
GROUP BY city, successes_so_far
HAVING count(*) >= 2
