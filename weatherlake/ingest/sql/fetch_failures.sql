-- uses: parsed_payloads
SELECT fetch_id, city, url, fetched_at, failure AS reason, error FROM parsed_payloads WHERE failure IS NOT NULL
