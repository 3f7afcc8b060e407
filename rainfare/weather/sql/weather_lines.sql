-- uses: split_exports
-- Every observation line, typed and judged.
WITH numbered AS (
    SELECT file_name, series, fetched_at, header_line, utc_offset_seconds, unnest(lines) AS raw_weather_row,
        generate_subscripts(lines, 1)::INT AS line_number
    FROM split_exports
    WHERE passes
), typed AS (
    SELECT *, string_split(raw_weather_row, ',') AS f, nullif(f[1], '') AS raw_time,
        try_cast(f[2] AS DOUBLE) AS temperature_2m,
        CASE WHEN regexp_full_match(f[3], '[+-]?\d+') THEN try_cast(f[3] AS INT) END AS weather_code,
        try_cast(f[4] AS DOUBLE) AS precipitation
    FROM numbered
    WHERE line_number > header_line AND NOT regexp_full_match(raw_weather_row, ' *')
), timed AS (
    SELECT *, len(f) <> 4 OR (f[2] <> '' AND temperature_2m IS NULL) OR (f[3] <> '' AND weather_code IS NULL)
            OR (f[4] <> '' AND precipitation IS NULL) AS malformed,
        CASE WHEN regexp_full_match(raw_time, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?')
            THEN timezone('UTC', try_cast(raw_time AS TIMESTAMP) - to_seconds(utc_offset_seconds)) END AS observed_at
    FROM typed
)
SELECT *, concat_ws(',',
    CASE WHEN observed_at IS NULL THEN 'invalid_weather_timestamp' END,
    CASE WHEN epoch_us(timezone('America/New_York', observed_at)) % 3600000000 <> 0 THEN 'weather_not_on_hour' END,
    CASE WHEN isfinite(temperature_2m) IS NOT TRUE THEN 'invalid_temperature' END,
    CASE WHEN (isfinite(precipitation) AND precipitation >= 0) IS NOT TRUE THEN 'invalid_precipitation' END,
    CASE WHEN malformed THEN 'malformed_weather_row' END
) AS rejection_reasons
FROM timed
