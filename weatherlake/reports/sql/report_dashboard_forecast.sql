-- uses: snapshot first_forecast_per_date
SELECT CAST(place AS INTEGER) AS city_rank, city, forecast_date, avg_temp_c
FROM snapshot JOIN first_forecast_per_date USING (city)
WHERE place <= 5
