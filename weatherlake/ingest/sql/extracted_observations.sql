-- uses: parsed_payloads payload_numbers
-- The observation of each readable payload, with the reason if validation refuses it.
WITH numbers AS (
    SELECT fetch_id, map_from_entries(list((
        field, CASE WHEN text IS NULL AND field IN ('latitude', 'longitude', 'winddirDegree') THEN 0 ELSE value END
    ))) AS n
    FROM payload_numbers
    WHERE day_idx IS NULL
    GROUP BY fetch_id
)
SELECT fetch_id, city,
    coalesce(doc ->> '$.nearest_area[0].country[0].value', 'IR') AS country,
    n['latitude'] AS latitude,
    n['longitude'] AS longitude,
    n['temp_C'] AS temp_c,
    n['FeelsLikeC'] AS feels_like_c,
    CAST(n['humidity'] AS BIGINT) AS humidity,
    n['windspeedKmph'] AS wind_speed_kmh,
    string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW', ' ')[
        (CAST(n['winddirDegree'] / 22.5 AS BIGINT) % 16 + 16) % 16 + 1] AS wind_direction,
    coalesce(doc ->> '$.current_condition[0].weatherDesc[0].value', '') AS weather_desc,
    n['visibility'] AS visibility_km,
    n['pressure'] AS pressure_mb,
    CAST(n['uvIndex'] AS BIGINT) AS uv_index,
    fetched_at,
    CASE
        WHEN temp_c IS NULL OR temp_c NOT BETWEEN -60 AND 65 THEN 'temp_c'
        WHEN humidity NOT BETWEEN 0 AND 100 THEN 'humidity'
    END AS reason
FROM parsed_payloads JOIN numbers USING (fetch_id)
