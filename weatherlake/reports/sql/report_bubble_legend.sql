-- uses: report_bubble
SELECT *, printf('%s (%.0f km/h)', entry, round_even(wind_kmh, 0)) AS label
FROM (
    SELECT 'Low wind' AS entry, min(wind_filled) AS wind_kmh, min(bubble_size) AS bubble_size FROM report_bubble
    UNION ALL
    SELECT 'High wind', max(wind_filled), max(bubble_size) FROM report_bubble
)
WHERE wind_kmh IS NOT NULL
