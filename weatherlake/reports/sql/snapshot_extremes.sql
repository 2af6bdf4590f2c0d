-- uses: snapshot
WITH contenders AS (
    SELECT city, place,
        unnest(['Hottest', 'Coolest', 'Moistest', 'Windiest']) AS kpi,
        unnest([temp_c, temp_c, humidity, wind_speed_kmh]) AS value
    FROM snapshot
), holders AS (
    SELECT * FROM contenders
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kpi ORDER BY if(kpi = 'Coolest', value, -value), place) = 1
)
SELECT kpi, city, value,
    CASE kpi WHEN 'Windiest' THEN NULL WHEN 'Moistest' THEN printf('%.0f %%', value) ELSE printf('%.1f °C', value) END
        AS label
FROM unnest(['Hottest', 'Coolest', 'Moistest', 'Windiest']) AS kpis(kpi) LEFT JOIN holders USING (kpi)
