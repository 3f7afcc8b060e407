-- uses: judged_trips
SELECT source_table, upload_id, vendor_id, pu_location_id, pickup_time, dropoff_time, passenger_count,
    trip_distance, tip_amount, total_amount
FROM judged_trips
WHERE policy = 'standard' AND rejection_reasons = ''
