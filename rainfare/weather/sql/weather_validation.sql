-- uses: weather_lines
SELECT file_name, line_number, series, observed_at, rejection_reasons FROM weather_lines
