-- uses: measured_trips
SELECT upload_id, pickup_label AS raw_pickup_datetime, dropoff_label AS raw_dropoff_datetime, pickup_time,
    dropoff_time, trip_duration_seconds
FROM measured_trips
WHERE source_table = 'trip_uploads'
