-- uses: parsed_payloads
WITH RECURSIVE members AS (
    SELECT fetch_id, fetched_at, CAST(NULL AS VARCHAR) AS key_path, doc AS value FROM parsed_payloads
    UNION ALL
    SELECT fetch_id, fetched_at, nullif(concat_ws('.', key_path, unnest(json_keys(value))), ''),
        unnest(if(json_type(value) = 'ARRAY', json_extract(value, '$[*]'), json_extract(value, '$.*')))
    FROM members
)
SELECT key_path, count(DISTINCT fetch_id) AS payloads, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM members
WHERE key_path IS NOT NULL
GROUP BY key_path
