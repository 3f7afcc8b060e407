SELECT vehicle_id, event_id, event_time, city, zone_id, latitude, longitude, available
FROM fleet_events
WHERE event_type = 'position' AND abs(latitude) <= 90 AND abs(longitude) <= 180
    AND NOT (latitude = 0 AND longitude = 0) AND event_time <= ingested_at
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC, event_id DESC, delivery_id) = 1
