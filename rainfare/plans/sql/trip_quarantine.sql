-- uses: validated_trips
SELECT vendor_id, pu_location_id, do_location_id, raw_pickup_datetime, raw_dropoff_datetime, pickup_time,
    trip_distance, fare_amount, total_amount, trip_duration_seconds, average_speed_mph, rejection_reasons
FROM validated_trips
WHERE rejection_reasons <> ''
