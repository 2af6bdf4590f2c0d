WITH rules (action, host, path) AS (
    VALUES
        ('allow', 'org', '/'),
        ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'),
        ('block', 'com', '/de/')
),
addresses AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, addresses.host, addresses.path, rule, coalesce(action, 'allow') AS verdict
FROM addresses
LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, action
    FROM rules
    WHERE ends_with('.' || addresses.host, '.' || rules.host) AND starts_with(addresses.path, rules.path)
    ORDER BY length(rules.host || rules.path) DESC
    LIMIT 1
) ON true
