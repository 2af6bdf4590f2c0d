-- uses: valid_observations
SELECT item_id, city, fetched_at, if(temp_c > high, 'high', 'low') AS kind, temp_c,
    if(temp_c > high, high, low) AS record_c
FROM valid_observations
    JOIN (SELECT city, min(temp_c) AS low, max(temp_c) AS high FROM weather_current GROUP BY city) USING (city)
WHERE temp_c NOT BETWEEN low AND high
