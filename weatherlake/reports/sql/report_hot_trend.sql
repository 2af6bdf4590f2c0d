-- uses: hottest_cities first_forecast_per_date
SELECT city_rank, city, forecast_date, avg_temp_c, min_temp_c, max_temp_c
FROM hottest_cities JOIN first_forecast_per_date USING (city)
