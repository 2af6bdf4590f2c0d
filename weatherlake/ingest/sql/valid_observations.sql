-- uses: routed_items
SELECT * FROM routed_items WHERE item_type = 'current' AND reason IS NULL
