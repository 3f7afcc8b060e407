-- uses: trips_with_weather
SELECT pu_location_id, do_location_id,
    count(*) FILTER (precipitation > 0) AS wet_trips, count(*) FILTER (precipitation = 0) AS dry_trips,
    median(trip_duration_seconds) FILTER (precipitation > 0) AS wet_median_seconds,
    median(trip_duration_seconds) FILTER (precipitation = 0) AS dry_median_seconds,
    wet_median_seconds / dry_median_seconds AS slowdown
FROM trips_with_weather
WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY 1, 2
HAVING wet_trips > 0 AND dry_trips > 0
