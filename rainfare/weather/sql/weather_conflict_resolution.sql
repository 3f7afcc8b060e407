-- uses: accepted_weather_lines
SELECT series, observed_at, file_name, temperature_2m, weather_code, precipitation,
    count(*) OVER (PARTITION BY series, observed_at) AS candidate_count
FROM accepted_weather_lines
QUALIFY row_number() OVER (
    PARTITION BY series, observed_at ORDER BY fetched_at DESC, file_name DESC, line_number DESC) = 1
