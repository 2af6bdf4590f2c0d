-- Each distinct payload, with why it failed or else its document.
SELECT *, CASE WHEN failure IS NULL THEN TRY_CAST(body AS JSON) END AS doc
FROM (
    SELECT DISTINCT *,
        CASE
            WHEN error IS NOT NULL THEN 'request_failed'
            WHEN json_type(TRY_CAST(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        END AS failure
    FROM payloads
)
