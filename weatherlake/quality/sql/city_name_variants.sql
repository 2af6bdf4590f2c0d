WITH spellings AS (
    SELECT city, nfc_normalize(lower(regexp_replace(trim(city, ' '), ' +', ' ', 'g'))) AS folded,
        count(fetch_id) AS readings
    FROM (SELECT city FROM locations UNION SELECT city FROM weather_current) LEFT JOIN weather_current USING (city)
    GROUP BY city
)
SELECT *, first_value(city) OVER (PARTITION BY folded ORDER BY readings DESC, city) AS canonical
FROM spellings
QUALIFY count(*) OVER (PARTITION BY folded) > 1
