-- uses: daily_means
SELECT city, min(obs_date) AS start_date, max(obs_date) AS end_date, CAST(count(*) AS INTEGER) AS hot_days,
    max(high) AS peak_temp_c, first(obs_date ORDER BY high DESC, obs_date) AS peak_date
FROM (
    SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY city ORDER BY obs_date) AS INTEGER) AS spell
    FROM daily_means
    WHERE high >= 32
)
GROUP BY city, spell
HAVING count(*) >= 3
