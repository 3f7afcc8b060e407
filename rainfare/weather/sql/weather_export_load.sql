-- uses: weather_lines
SELECT file_name, line_number, raw_weather_row, utc_offset_seconds, raw_time, temperature_2m, weather_code,
    precipitation, malformed
FROM weather_lines
