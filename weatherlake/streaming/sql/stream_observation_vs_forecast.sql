-- uses: routed_items valid_observations
SELECT o.item_id, f.item_id AS forecast_item_id, o.city, o.temp_c, f.min_temp_c, f.max_temp_c,
    CASE WHEN f.min_temp_c + f.max_temp_c IS NOT NULL THEN o.temp_c BETWEEN f.min_temp_c AND f.max_temp_c END AS in_band
FROM valid_observations AS o JOIN routed_items AS f USING (fetch_id)
WHERE f.item_type = 'forecast' AND f.day_idx = 0
