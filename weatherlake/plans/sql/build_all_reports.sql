-- uses: report_temp_comparison report_hot_trend report_heatmap report_bubble report_dashboard
SELECT 'report_temp_comparison' AS report, count(*) AS row_count, count(DISTINCT city) AS city_count,
    sum(temp_c) AS value_sum
FROM report_temp_comparison
UNION ALL SELECT 'report_hot_trend', count(*), count(DISTINCT city), sum(avg_temp_c) FROM report_hot_trend
UNION ALL SELECT 'report_heatmap', count(*), count(DISTINCT city), sum(normalised) FROM report_heatmap
UNION ALL SELECT 'report_bubble', count(*), count(DISTINCT city), sum(bubble_size) FROM report_bubble
UNION ALL SELECT 'report_dashboard', count(*), count(DISTINCT city), sum(value) FROM report_dashboard
