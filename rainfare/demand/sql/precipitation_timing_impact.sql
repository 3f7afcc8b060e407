-- uses: trips_with_weather
SELECT same_stamp_category, weather_category, count(*) AS trip_count, count(DISTINCT pickup_hour) AS hour_count
FROM trips_with_weather
GROUP BY ALL
