SELECT *, (abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)) IS TRUE AS is_fix
FROM fleet_events
QUALIFY delivery_id = min(delivery_id) OVER (PARTITION BY event_id)
