-- uses: extracted_observations
SELECT * EXCLUDE (reason) FROM extracted_observations WHERE reason IS NULL
