-- uses: scan_current
SELECT * FROM scan_current QUALIFY row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, fetch_id) = 1
