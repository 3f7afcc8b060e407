-- uses: accepted_weather_lines
SELECT series, lag(observed_at) OVER (PARTITION BY series ORDER BY observed_at) + INTERVAL 1 HOUR AS first_missing,
    observed_at - INTERVAL 1 HOUR AS last_missing,
    (epoch_us(observed_at) - epoch_us(first_missing)) // 3600000000 AS missing_hours
FROM accepted_weather_lines
QUALIFY missing_hours > 0
