-- uses: extracted_observations
SELECT fetch_id, city, fetched_at, reason, temp_c, humidity FROM extracted_observations WHERE reason IS NOT NULL
