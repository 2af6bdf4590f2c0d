-- uses: payload_numbers
SELECT field, count(fetch_id) - count(text) AS missing, count(text) - count(value) AS unparseable,
    count(value) AS parsed, min(value) AS min_value, max(value) AS max_value
FROM unnest(['temp_C', 'FeelsLikeC', 'windspeedKmph', 'visibility', 'pressure', 'humidity', 'winddirDegree', 'uvIndex',
             'latitude', 'longitude', 'maxtempC', 'mintempC', 'tempC', 'hourly_humidity', 'precipMM']) AS fields(field)
    LEFT JOIN payload_numbers USING (field)
GROUP BY field
