-- uses: latest_per_city
SELECT city, fetch_id, fetched_at, * EXCLUDE (city, fetch_id, fetched_at) FROM latest_per_city
