-- uses: first_deliveries
SELECT *, (
    SELECT min(event_time) FROM first_deliveries e
    WHERE event_type = 'command_ack' AND e.command_id = c.command_id AND e.vehicle_id = c.vehicle_id
        AND event_time >= issued_at
) AS acked_at
FROM vehicle_commands c
