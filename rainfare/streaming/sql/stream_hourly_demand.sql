WITH trips AS (
    SELECT city, timezone('UTC', date_trunc('hour', timezone('UTC', event_time))) AS hour_start, trip_id,
        min(ingested_at) AS arrived
    FROM fleet_events
    WHERE event_type = 'trip_started' AND trip_id IS NOT NULL
    GROUP BY ALL
)
SELECT city, hour_start, count(*) AS trip_count,
    count(*) FILTER (arrived > hour_start + INTERVAL 70 MINUTE) AS late_trips
FROM trips
GROUP BY city, hour_start
