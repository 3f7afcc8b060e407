-- uses: first_deliveries
SELECT event_id, delivery_id, vehicle_id, event_type, event_time, ingested_at, trip_id, total_amount
FROM first_deliveries
