WITH by_field AS (
    SELECT event_id, field, count(*) AS deliveries, min(delivery_id) AS first_delivery_id,
        (epoch_us(max(ingested_at)) - epoch_us(min(ingested_at))) / 1e6 AS spread_seconds,
        count(DISTINCT coalesce(content, 'absent')) AS versions,
        list_position(
            ['vehicle_id', 'city', 'schema_version', 'event_type', 'event_time', 'trip_id', 'command_id', 'zone_id',
            'latitude', 'longitude', 'available', 'pickup_time', 'dropoff_time', 'passenger_count', 'trip_distance',
            'total_amount', 'currency', 'card_token'], field) AS place
    FROM (
        SELECT event_id, delivery_id, ingested_at, COLUMNS(* EXCLUDE (event_id, delivery_id, ingested_at))::VARCHAR
        FROM fleet_events
    ) UNPIVOT INCLUDE NULLS (content FOR field IN (COLUMNS(* EXCLUDE (event_id, delivery_id, ingested_at))))
    GROUP BY event_id, field
)
SELECT event_id, deliveries, first_delivery_id, spread_seconds,
    coalesce(string_agg(field, ',' ORDER BY place) FILTER (versions > 1), '') AS differing_fields
FROM by_field
WHERE deliveries > 1
GROUP BY ALL
