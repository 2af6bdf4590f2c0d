-- uses: parsed_payloads payload_days payload_slots
-- One row per place where a number belongs: its text, and its value if the text is of the right kind.
WITH texts AS (
    SELECT fetch_id, NULL AS day_idx, NULL AS slot_idx, field, doc ->> ('$.current_condition[0].' || field) AS text
    FROM parsed_payloads,
        unnest(['temp_C', 'FeelsLikeC', 'windspeedKmph', 'visibility', 'pressure',
                'humidity', 'winddirDegree', 'uvIndex']) AS fields(field)
    WHERE failure IS NULL
    UNION ALL
    SELECT fetch_id, NULL, NULL, field, doc ->> ('$.nearest_area[0].' || field)
    FROM parsed_payloads, unnest(['latitude', 'longitude']) AS fields(field)
    WHERE failure IS NULL
    UNION ALL
    SELECT fetch_id, day_idx, NULL, field, day ->> field
    FROM payload_days, unnest(['maxtempC', 'mintempC']) AS fields(field)
    UNION ALL
    SELECT fetch_id, day_idx, slot_idx, field, slot ->> replace(field, 'hourly_', '')
    FROM payload_slots, unnest(['tempC', 'hourly_humidity', 'precipMM']) AS fields(field)
)
SELECT *,
    CASE
        WHEN field IN ('humidity', 'winddirDegree', 'uvIndex', 'hourly_humidity') THEN
            CASE WHEN regexp_full_match(text, ' *[+-]?\d+ *') THEN CAST(TRY_CAST(text AS BIGINT) AS DOUBLE) END
        WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(TRY_CAST(text AS DOUBLE))
            THEN TRY_CAST(text AS DOUBLE)
    END AS value
FROM texts
