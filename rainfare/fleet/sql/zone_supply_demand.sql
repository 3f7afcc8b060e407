-- uses: first_deliveries
SELECT zone_id, timezone('UTC', date_trunc('hour', timezone('UTC', event_time))) AS hour_start,
    count(DISTINCT vehicle_id) FILTER (event_type = 'position' AND available) AS free_vehicles,
    count(DISTINCT trip_id) FILTER (event_type = 'trip_started') AS pickups,
    pickups / nullif(free_vehicles, 0) AS pickups_per_vehicle
FROM first_deliveries
WHERE zone_id IS NOT NULL
GROUP BY 1, 2
HAVING free_vehicles + pickups > 0
