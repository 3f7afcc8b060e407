-- uses: city_trips_enriched
SELECT city, local_pickup::DATE AS local_date, weather_category, count(*) AS trip_count,
    avg(total_amount) AS average_total_amount, avg(trip_distance) AS average_trip_distance
FROM city_trips_enriched JOIN valid_fleet_trips USING (trip_id, city)
GROUP BY ALL
