-- uses: accepted_weather_lines, month_hours
WITH hours AS (
    SELECT series, unnest((SELECT list(pickup_hour) FROM month_hours)) AS pickup_hour
    FROM (SELECT DISTINCT series FROM weather_files)
), needed AS (
    SELECT *, unnest(['instantaneous', 'precipitation']) AS kind,
        unnest([pickup_hour, pickup_hour + INTERVAL 1 HOUR]) AS observed_at
    FROM hours
)
SELECT series, kind, pickup_hour FROM needed ANTI JOIN accepted_weather_lines USING (series, observed_at)
