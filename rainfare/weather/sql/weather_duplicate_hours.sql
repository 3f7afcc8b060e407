-- uses: accepted_weather_lines
SELECT series, observed_at, count(*) AS line_count, count(DISTINCT file_name) AS file_count,
    count(DISTINCT (temperature_2m, weather_code, precipitation)) > 1 AS conflicting
FROM accepted_weather_lines
GROUP BY ALL
HAVING line_count > 1
