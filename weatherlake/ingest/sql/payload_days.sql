-- uses: parsed_payloads
SELECT fetch_id, city, fetched_at, CAST(generate_subscripts(days, 1) - 1 AS INTEGER) AS day_idx, unnest(days) AS day
FROM (SELECT *, json_extract(doc, '$.weather[*]') AS days FROM parsed_payloads)
