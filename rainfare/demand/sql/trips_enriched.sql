-- uses: trips_with_weather
SELECT pickup_time, trip_distance, total_amount, pickup_hour, temperature_2m, weather_code,
    precipitation_interval_start, precipitation, weather_category
FROM trips_with_weather
