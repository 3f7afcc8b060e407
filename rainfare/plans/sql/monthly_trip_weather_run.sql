-- uses: accepted_trips, weather_gate_verdicts
WITH gate AS (
    SELECT coalesce(max(verdict), 'empty') AS verdict FROM weather_gate_verdicts WHERE series = 'nyc_archive'
), archive AS (
    SELECT * FROM accepted_weather_lines WHERE series = 'nyc_archive'
), enriched AS (
    SELECT t.*, at_start.temperature_2m,
        CASE sign(at_end.precipitation) WHEN 1 THEN 'Precipitation' WHEN 0 THEN 'No precipitation' ELSE 'Unknown' END
            AS category
    FROM accepted_trips t
    LEFT JOIN archive at_start ON at_start.observed_at = pickup_hour
    LEFT JOIN archive at_end ON at_end.observed_at = pickup_hour + INTERVAL 1 HOUR
), lines AS (
    SELECT rejection_reasons FROM weather_lines WHERE series = 'nyc_archive'
), flags AS (
    SELECT 'trip_reasons' AS section, unnest(string_split(rejection_reasons, ',')) AS reason FROM validated_trips
    UNION ALL
    SELECT 'weather_reasons', unnest(string_split(rejection_reasons, ',')) FROM lines
), figures(section, item, figure) AS (
    SELECT 'counts', 'raw_trips', count(*) FROM taxi_trips
    UNION ALL SELECT 'counts', 'accepted_trips', count(*) FROM accepted_trips
    UNION ALL SELECT 'counts', 'rejected_trips', count(*) FROM validated_trips WHERE rejection_reasons <> ''
    UNION ALL SELECT 'counts', 'out_of_period_trips', count(*)
        FROM flags WHERE reason = 'pickup_outside_analysis_period'
    UNION ALL SELECT 'counts', 'raw_weather', count(*) FROM lines
    UNION ALL SELECT 'counts', 'accepted_weather', count(*) FROM archive
    UNION ALL SELECT 'counts', 'rejected_weather', count(*) FROM lines WHERE rejection_reasons <> ''
    UNION ALL SELECT 'counts', 'enriched_trips', count(*) FROM enriched
    UNION ALL SELECT 'counts', 'unmatched_trips', count(*) FROM enriched WHERE temperature_2m IS NULL
    UNION ALL SELECT 'counts', 'coverage_percent', round(100 * count(temperature_2m) / nullif(count(*), 0), 4)
        FROM enriched
    UNION ALL SELECT section, reason, count(*) FROM flags WHERE reason <> '' GROUP BY ALL
    UNION ALL SELECT 'trip_count', category, count(*) FROM enriched GROUP BY ALL
    UNION ALL SELECT 'average_total_amount', category, round(avg(total_amount), 2) FROM enriched GROUP BY ALL
    UNION ALL SELECT 'average_trip_distance', category, round(avg(trip_distance), 2) FROM enriched GROUP BY ALL
    UNION ALL SELECT 'hourly_trips', strftime(tpep_pickup_datetime, '%H'), count(*) FROM enriched GROUP BY ALL
)
SELECT * FROM figures WHERE (SELECT verdict FROM gate) = 'pass'
UNION ALL
SELECT 'stopped', verdict, NULL FROM gate WHERE verdict <> 'pass'
