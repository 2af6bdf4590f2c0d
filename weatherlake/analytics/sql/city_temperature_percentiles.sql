-- uses: snapshot
SELECT city, count(*) AS readings,
    quantile_cont(o.temp_c, 0.05) AS p05_c, median(o.temp_c) AS median_c, quantile_cont(o.temp_c, 0.95) AS p95_c,
    s.temp_c AS current_temp_c, count(*) FILTER (o.temp_c <= s.temp_c) / count(*) AS share_at_or_below
FROM weather_current AS o JOIN snapshot AS s USING (city)
GROUP BY city, s.temp_c
