-- Both trip sources with instants, duration and speed. DuckDB reads a repeated wall-clock time as its second
-- occurrence, so the instant an hour earlier is preferred where it shows the same time.
WITH labelled AS (
    SELECT *, '(\d{4})-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?' AS shape FROM trip_uploads
), walls AS (
    SELECT 'taxi_trips' AS source_table, * FROM taxi_trips
    UNION ALL BY NAME
    SELECT 'trip_uploads' AS source_table, upload_id, passenger_count, trip_distance, total_amount,
        l.tpep_pickup_datetime AS pickup_label, l.tpep_dropoff_datetime AS dropoff_label,
        CASE WHEN regexp_full_match(l.tpep_pickup_datetime, shape)
            THEN try_cast(l.tpep_pickup_datetime AS TIMESTAMP) END AS tpep_pickup_datetime,
        CASE WHEN regexp_full_match(l.tpep_dropoff_datetime, shape)
            THEN try_cast(l.tpep_dropoff_datetime AS TIMESTAMP) END AS tpep_dropoff_datetime
    FROM labelled l
), later AS (
    SELECT *, timezone('America/New_York', tpep_pickup_datetime) AS later_pickup,
        timezone('America/New_York', tpep_dropoff_datetime) AS later_dropoff
    FROM walls
)
SELECT * EXCLUDE (later_pickup, later_dropoff),
    if(timezone('America/New_York', later_pickup - INTERVAL 1 HOUR) = tpep_pickup_datetime,
        later_pickup - INTERVAL 1 HOUR, later_pickup) AS pickup_time,
    if(timezone('America/New_York', later_dropoff - INTERVAL 1 HOUR) = tpep_dropoff_datetime,
        later_dropoff - INTERVAL 1 HOUR, later_dropoff) AS dropoff_time,
    (epoch_us(dropoff_time) - epoch_us(pickup_time)) / 1e6 AS trip_duration_seconds,
    CASE WHEN trip_duration_seconds > 0 THEN trip_distance * 3600 / trip_duration_seconds END AS average_speed_mph
FROM later
