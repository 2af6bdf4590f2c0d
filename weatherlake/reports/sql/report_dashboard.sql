-- uses: report_kpis report_wind_ranking actual_vs_feels report_dashboard_forecast
SELECT *, '2024-07-03 06:30 UTC' AS generated_at
FROM (
    SELECT 'kpi', kpi, 1, city, CAST(NULL AS DATE), value FROM report_kpis
    UNION ALL SELECT 'wind', 'Wind', city_rank, city, NULL, wind_speed_kmh FROM report_wind_ranking
    UNION ALL SELECT 'feels', 'Actual', city_rank, city, NULL, temp_c FROM actual_vs_feels
    UNION ALL SELECT 'feels', 'Feels Like', city_rank, city, NULL, feels_like_c FROM actual_vs_feels
    UNION ALL SELECT 'forecast', 'Mean', city_rank, city, forecast_date, avg_temp_c FROM report_dashboard_forecast
) AS panels(panel, series, city_rank, city, forecast_date, value)
