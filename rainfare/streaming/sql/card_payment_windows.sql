SELECT delivery_id, event_id, trip_id, card_token,
    to_timestamp((floor(epoch(event_time) / 600) - unnest([0, 1, 2])) * 600) AS window_start
FROM fleet_events
WHERE event_type = 'payment' AND card_token IS NOT NULL
