-- uses: accepted_trips
SELECT h::INT AS pickup_hour_of_day, count(pickup_time) AS trip_count
FROM range(24) hours(h) LEFT JOIN accepted_trips ON hour_of_day = h
GROUP BY ALL
