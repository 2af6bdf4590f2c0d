-- uses: payload_days
SELECT fetch_id, city, day_idx, CAST(generate_subscripts(slots, 1) - 1 AS INTEGER) AS slot_idx, unnest(slots) AS slot
FROM (SELECT *, json_extract(day, '$.hourly[*]') AS slots FROM payload_days)
