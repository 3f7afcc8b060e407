-- uses: weather_lines
SELECT series, observed_at, fetched_at, file_name, line_number, temperature_2m, weather_code, precipitation
FROM weather_lines
WHERE rejection_reasons = ''
