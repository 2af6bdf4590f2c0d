-- uses: payload_days payload_numbers
-- Each forecast day of each readable payload; forecast_date is null unless date_text is a real date.
WITH numbers AS (
    SELECT fetch_id, day_idx,
        max(value) FILTER (field = 'maxtempC') AS max_temp_c,
        max(value) FILTER (field = 'mintempC') AS min_temp_c,
        round_even(10 * sum(value) FILTER (field = 'tempC') / count(value) FILTER (field = 'tempC'), 0) / 10
            AS avg_temp_c,
        CAST(round_even(avg(value) FILTER (field = 'hourly_humidity'), 0) AS BIGINT) AS avg_humidity,
        max(value) FILTER (field = 'precipMM' AND slot_idx = 0) AS first_rain
    FROM payload_numbers
    GROUP BY fetch_id, day_idx
)
SELECT fetch_id, day_idx, city,
    day ->> 'date' AS date_text,
    CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN TRY_CAST(date_text AS DATE) END AS forecast_date,
    max_temp_c, min_temp_c, avg_temp_c, avg_humidity,
    CASE WHEN (day ->> '$.hourly[0].precipMM') IS NULL THEN 0 ELSE first_rain END AS total_rain_mm,
    coalesce(day ->> '$.astronomy[0].sunrise', '') AS sunrise,
    coalesce(day ->> '$.astronomy[0].sunset', '') AS sunset,
    fetched_at
FROM payload_days JOIN numbers USING (fetch_id, day_idx)
