-- uses: split_exports
SELECT file_name, series, header_line, time_line_count, passes FROM split_exports
