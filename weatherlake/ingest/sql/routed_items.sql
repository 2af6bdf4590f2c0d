-- Each distinct feed item with NaN as null, its date typed, and the reason if it cannot be stored.
SELECT *,
    CASE
        WHEN item_type IS NULL OR item_type NOT IN ('current', 'forecast') THEN 'unknown_type'
        WHEN item_type = 'current' AND (temp_c IS NULL OR temp_c NOT BETWEEN -60 AND 65) THEN 'temp_c'
        WHEN item_type = 'current' AND humidity NOT BETWEEN 0 AND 100 THEN 'humidity'
        WHEN city IS NULL OR fetched_at IS NULL THEN 'missing_required'
        WHEN item_type = 'forecast' AND forecast_date IS NULL THEN 'missing_required'
    END AS reason
FROM (
    SELECT DISTINCT item_id, item_type, fetch_id, city, fetched_at, country, humidity, weather_desc, day_idx,
        avg_humidity, if(isnan(COLUMNS('.*_(?:c|kmh|mm)$')), NULL, COLUMNS('.*_(?:c|kmh|mm)$')) AS '\0',
        TRY_CAST(regexp_extract(forecast_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS forecast_date
    FROM feed_items
)
