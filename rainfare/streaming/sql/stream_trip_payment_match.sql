SELECT DISTINCT c.trip_id, c.event_id AS completion_event_id, p.event_id AS payment_event_id,
    (epoch_us(p.event_time) - epoch_us(c.event_time)) / 1e6 AS lag_seconds, p.total_amount AS paid_amount
FROM fleet_events c
LEFT JOIN fleet_events p ON p.event_type = 'payment' AND p.trip_id = c.trip_id
    AND p.event_time BETWEEN c.event_time - INTERVAL 5 MINUTE AND c.event_time + INTERVAL 60 MINUTE
WHERE c.event_type = 'trip_completed' AND c.trip_id IS NOT NULL
