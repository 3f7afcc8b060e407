-- uses: first_deliveries
SELECT event_id, vehicle_id, event_time, lag(event_id) OVER w AS previous_event_id,
    2 * 3958.8 * asin(sqrt(sin(radians(latitude - lag(latitude) OVER w) / 2) ^ 2
        + cos(radians(lag(latitude) OVER w)) * cos(radians(latitude))
        * sin(radians(longitude - lag(longitude) OVER w) / 2) ^ 2)) AS miles,
    (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 1e6 AS elapsed_seconds
FROM first_deliveries
WHERE is_fix
WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time, event_id)
QUALIFY miles > 0.5 AND miles * 3600 > 100 * elapsed_seconds
