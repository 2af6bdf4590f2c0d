-- uses: routed_items
SELECT * FROM routed_items WHERE item_type = 'forecast' AND reason IS NULL
