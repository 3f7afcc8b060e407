-- uses: trips_with_weather
SELECT 'enriched' AS sink, pickup_date, weather_category AS label, count(*) AS trip_count
FROM trips_with_weather
GROUP BY ALL
UNION ALL
SELECT 'quarantine', pickup_date, rejection_reasons, count(*)
FROM validated_trips
WHERE rejection_reasons <> ''
GROUP BY ALL
