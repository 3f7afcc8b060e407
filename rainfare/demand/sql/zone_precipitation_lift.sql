-- uses: trips_with_weather, wet_dry_demand_rates
SELECT pu_location_id, count(*) FILTER (precipitation > 0 AND dry_hours > 0) AS wet_trips,
    sum(if(precipitation = 0, wet_hours / dry_hours, 0)) AS expected_trips,
    wet_trips / nullif(expected_trips, 0) AS lift
FROM trips_with_weather JOIN wet_dry_demand_rates USING (weekday, hour_of_day)
WHERE pu_location_id IS NOT NULL
GROUP BY pu_location_id
