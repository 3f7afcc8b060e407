-- Each export as a list of lines. These statements split fields at every comma and know no CSV quoting.
SELECT file_name, series, fetched_at, regexp_split_to_array(file_text, '\r?\n') AS lines,
    list_position(lines, 'time,temperature_2m (°C),weather_code (wmo code),precipitation (mm)') AS header_line,
    len([line FOR line IN lines IF starts_with(line, 'time,')])::INT AS time_line_count,
    header_line IS NOT NULL AND time_line_count = 1 AS passes,
    string_split(lines[2], ',') AS metadata,
    CASE WHEN regexp_full_match(metadata[4], '[+-]?\d+') THEN try_cast(metadata[4] AS INT) END AS utc_offset_seconds
FROM weather_files
