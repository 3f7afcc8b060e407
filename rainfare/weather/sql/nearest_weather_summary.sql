-- uses: accepted_trips, weather_gate_verdicts, weather_file_metadata
WITH candidates AS (
    SELECT series, latitude, longitude
    FROM (SELECT series, min(file_name) AS file_name FROM weather_files GROUP BY series)
    JOIN weather_file_metadata USING (file_name)
    JOIN weather_gate_verdicts USING (series)
    WHERE verdict = 'pass' AND abs(latitude) <= 90 AND abs(longitude) <= 180
), chosen AS (
    SELECT zone_id, (
        SELECT series FROM candidates c
        ORDER BY sin(radians(c.latitude - z.latitude) / 2) ^ 2
            + cos(radians(z.latitude)) * cos(radians(c.latitude)) * sin(radians(c.longitude - z.longitude) / 2) ^ 2,
            series
        LIMIT 1
    ) AS series
    FROM taxi_zones z
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT pu_location_id,
    CASE sign(precipitation) WHEN 1 THEN 'Precipitation' WHEN 0 THEN 'No precipitation' ELSE 'Unknown' END
        AS weather_category,
    chosen.series, count(*) AS trip_count, avg(total_amount) AS average_total_amount
FROM accepted_trips
LEFT JOIN chosen ON zone_id = pu_location_id
LEFT JOIN accepted_weather_lines w ON w.series = chosen.series AND observed_at = pickup_hour + INTERVAL 1 HOUR
GROUP BY ALL
