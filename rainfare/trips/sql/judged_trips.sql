-- uses: measured_trips
-- Every trip under each of the policies that the named queries use.
SELECT *, concat_ws(',',
    CASE WHEN pickup_time IS NULL THEN 'invalid_pickup_timestamp' END,
    CASE WHEN dropoff_time IS NULL THEN 'invalid_dropoff_timestamp' END,
    CASE WHEN tpep_pickup_datetime::DATE NOT BETWEEN first_day AND last_day THEN 'pickup_outside_analysis_period' END,
    CASE WHEN trip_duration_seconds <= 0 THEN 'non_positive_duration' END,
    CASE WHEN trip_duration_seconds > max_hours * 3600 THEN 'excessive_duration' END,
    CASE WHEN (isfinite(trip_distance) AND trip_distance > 0) IS NOT TRUE THEN 'invalid_trip_distance' END,
    CASE WHEN isfinite(trip_distance) AND trip_distance > max_miles THEN 'excessive_distance' END,
    CASE WHEN isfinite(trip_distance) AND average_speed_mph > max_mph THEN 'excessive_speed' END,
    CASE WHEN (isfinite(total_amount) AND total_amount >= 0) IS NOT TRUE THEN 'invalid_total_amount' END,
    CASE WHEN NOT isfinite(passenger_count) OR passenger_count < 0 THEN 'invalid_passenger_count' END
) AS rejection_reasons
FROM (
    SELECT *, unnest(['standard', 'relaxed', 'february', 'wider']) AS policy,
        unnest(['2024-01-01', '2024-01-01', '2024-02-01', '2023-12-31']::DATE[]) AS first_day,
        unnest(['2024-01-31', '2024-01-31', '2024-02-29', '2024-02-01']::DATE[]) AS last_day,
        unnest([200, 500, 500, 500]) AS max_miles,
        unnest([24, 48, 48, 48]) AS max_hours,
        unnest([100, 150, 150, 150]) AS max_mph
    FROM measured_trips
)
