-- uses: weather_lines
SELECT file_name, line_number, raw_weather_row, utc_offset_seconds, raw_time, observed_at, temperature_2m,
    weather_code, precipitation, rejection_reasons
FROM weather_lines
WHERE rejection_reasons <> ''
