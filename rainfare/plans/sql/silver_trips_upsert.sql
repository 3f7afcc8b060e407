-- uses: latest_trip_records
SELECT trip_id, event_id, vehicle_id, city, pickup_time, dropoff_time, trip_distance, total_amount, currency,
    rejection_reasons
FROM latest_trip_records
