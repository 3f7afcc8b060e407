-- uses: first_deliveries
WITH legs AS (
    SELECT trip_id,
        2 * 3958.8 * asin(sqrt(sin(radians(latitude - lag(latitude) OVER w) / 2) ^ 2
            + cos(radians(lag(latitude) OVER w)) * cos(radians(latitude))
            * sin(radians(longitude - lag(longitude) OVER w) / 2) ^ 2)) AS miles,
        (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 1e6 AS elapsed
    FROM first_deliveries
    WHERE is_fix AND trip_id IS NOT NULL
    WINDOW w AS (PARTITION BY trip_id ORDER BY event_time, event_id)
)
SELECT trip_id, count(*) AS fix_count, sum(miles) AS track_miles, sum(elapsed) AS track_seconds,
    bool_or(miles > 0.5 AND miles * 3600 > 100 * elapsed) AS track_jumps
FROM legs
GROUP BY trip_id
