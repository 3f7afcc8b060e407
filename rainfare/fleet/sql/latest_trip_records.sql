-- uses: first_deliveries
WITH latest AS (
    SELECT *, (epoch_us(dropoff_time) - epoch_us(pickup_time)) / 1e6 AS duration
    FROM first_deliveries
    WHERE event_type IN ('trip_completed', 'trip_corrected') AND trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT *, concat_ws(',',
    CASE WHEN pickup_time IS NULL THEN 'invalid_pickup_timestamp' END,
    CASE WHEN dropoff_time IS NULL THEN 'invalid_dropoff_timestamp' END,
    CASE WHEN duration <= 0 THEN 'non_positive_duration' END,
    CASE WHEN duration > 86400 THEN 'excessive_duration' END,
    CASE WHEN (isfinite(trip_distance) AND trip_distance > 0) IS NOT TRUE THEN 'invalid_trip_distance' END,
    CASE WHEN isfinite(trip_distance) AND trip_distance > 200 THEN 'excessive_distance' END,
    CASE WHEN isfinite(trip_distance) AND duration > 0 AND trip_distance * 3600 / duration > 100
        THEN 'excessive_speed' END,
    CASE WHEN (isfinite(total_amount) AND total_amount >= 0) IS NOT TRUE THEN 'invalid_total_amount' END,
    CASE WHEN NOT isfinite(passenger_count) OR passenger_count < 0 THEN 'invalid_passenger_count' END
) AS rejection_reasons
FROM latest
