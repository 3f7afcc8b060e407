-- uses: trips_with_weather
SELECT weather_category, count(*) AS trip_count, round(avg(total_amount), 2) AS average_total_amount,
    round(avg(trip_distance), 2) AS average_trip_distance
FROM trips_with_weather
GROUP BY ALL
