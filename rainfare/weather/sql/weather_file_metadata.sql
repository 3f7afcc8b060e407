-- uses: split_exports
SELECT file_name, try_cast(metadata[1] AS DOUBLE) AS latitude, try_cast(metadata[2] AS DOUBLE) AS longitude,
    try_cast(metadata[3] AS DOUBLE) AS elevation, utc_offset_seconds, nullif(metadata[5], '') AS timezone,
    nullif(metadata[6], '') AS timezone_abbreviation, utc_offset_seconds::BIGINT + 18000 AS label_shift_seconds
FROM split_exports
