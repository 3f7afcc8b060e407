-- uses: answered_commands
WITH repositions AS (
    SELECT * FROM answered_commands WHERE command_type = 'reposition'
), credited AS (
    SELECT c.command_id, event_id, event_time, zone_id
    FROM first_deliveries e JOIN repositions c USING (vehicle_id)
    WHERE event_type = 'trip_started' AND event_time BETWEEN issued_at AND issued_at + INTERVAL 60 MINUTE
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY issued_at DESC, c.command_id DESC) = 1
), pickups AS (
    SELECT * FROM credited QUALIFY row_number() OVER (PARTITION BY command_id ORDER BY event_time, event_id) = 1
)
SELECT command_id, vehicle_id, target_zone_id,
    CASE WHEN acked_at <= expires_at THEN 'acked_in_time' WHEN acked_at > expires_at THEN 'acked_after_expiry'
        ELSE 'never_acked' END AS ack_status,
    event_id AS pickup_event_id, zone_id AS pickup_zone_id,
    (epoch_us(event_time) - epoch_us(issued_at)) / 1e6 AS wait_seconds,
    CASE WHEN event_id IS NULL THEN 'no_pickup' WHEN zone_id = target_zone_id THEN 'at_target'
        WHEN zone_id <> target_zone_id THEN 'elsewhere' ELSE 'unknown_zone' END AS outcome,
    ack_status = 'acked_after_expiry' AND outcome = 'at_target' AND event_time >= acked_at AS followed_expired
FROM repositions LEFT JOIN pickups USING (command_id)
