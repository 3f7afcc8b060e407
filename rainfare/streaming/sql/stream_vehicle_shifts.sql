WITH gaps AS (
    SELECT *,
        event_time > lag(event_time) OVER (PARTITION BY vehicle_id ORDER BY event_time) + INTERVAL 30 MINUTE AS opens
    FROM fleet_events
    WHERE event_type IN ('position', 'trip_started', 'trip_completed')
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS shift FROM gaps
)
SELECT vehicle_id, min(event_time) AS shift_start, max(event_time) AS shift_end,
    count(DISTINCT event_id) AS event_count,
    count(DISTINCT trip_id) FILTER (event_type = 'trip_completed') AS completed_trips
FROM numbered
GROUP BY vehicle_id, shift
