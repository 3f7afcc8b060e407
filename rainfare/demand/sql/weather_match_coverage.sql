-- uses: trips_with_weather
SELECT pickup_date, count(pickup_time) AS accepted_trips,
    count(pickup_time) - count(temperature_2m) AS unmatched_trips,
    count(pickup_time) - count(precipitation) AS missing_precipitation_trips,
    100 * (1 - unmatched_trips / nullif(count(pickup_time), 0)) AS coverage_percent
FROM (SELECT DISTINCT pickup_date FROM month_hours) LEFT JOIN trips_with_weather USING (pickup_date)
GROUP BY pickup_date
