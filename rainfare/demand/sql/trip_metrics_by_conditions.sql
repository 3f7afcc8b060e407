-- uses: trips_with_weather
SELECT ['band_and_code', 'band', 'code', 'all'][grouping(temperature_band, weather_code) + 1] AS breakdown,
    temperature_band, weather_code, count(*) AS trip_count, avg(total_amount) AS average_total_amount,
    avg(trip_distance) AS average_trip_distance, avg(trip_duration_seconds) AS average_duration_seconds
FROM (SELECT *, floor(temperature_2m / 5) * 5 + 0.0 AS temperature_band FROM trips_with_weather)
GROUP BY CUBE (temperature_band, weather_code)
HAVING trip_count > 0
