-- uses: validated_trips
SELECT pickup_time, dropoff_time, passenger_count, trip_distance, total_amount, trip_duration_seconds,
    average_speed_mph, rejection_reasons
FROM validated_trips
