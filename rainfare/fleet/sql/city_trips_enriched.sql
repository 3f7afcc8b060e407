-- uses: valid_fleet_trips, usable_city_weather
WITH local_times AS (
    SELECT trip_id, city, timezone(time_zone, pickup_time) AS local_pickup,
        pickup_time - (local_pickup - date_trunc('hour', local_pickup)) AS pickup_hour
    FROM valid_fleet_trips
    LEFT JOIN (SELECT * FROM cities WHERE time_zone IN (SELECT name FROM pg_timezone_names())) USING (city)
)
SELECT t.*, at_start.temperature_2m, at_end.precipitation, coalesce(at_end.category, 'Unknown') AS weather_category
FROM local_times t
LEFT JOIN usable_city_weather at_start ON at_start.city = t.city AND at_start.observed_at = pickup_hour
LEFT JOIN usable_city_weather at_end ON at_end.city = t.city AND at_end.observed_at = pickup_hour + INTERVAL 1 HOUR
