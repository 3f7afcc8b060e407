-- uses: hourly_demand_calendar
SELECT weekday, hour_of_day,
    count(*) FILTER (precipitation > 0) AS wet_hours, count(*) FILTER (precipitation = 0) AS dry_hours,
    sum(trip_count) FILTER (precipitation > 0) / wet_hours AS trips_per_wet_hour,
    sum(trip_count) FILTER (precipitation = 0) / dry_hours AS trips_per_dry_hour,
    trips_per_wet_hour / nullif(trips_per_dry_hour, 0) AS wet_to_dry_ratio
FROM hourly_demand_calendar
GROUP BY 1, 2
