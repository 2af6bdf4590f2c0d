-- uses: routed_items
SELECT item_id, fetch_id, city, if(reason IS NULL, 'weather_' || item_type, 'quarantine') AS destination, reason
FROM routed_items
