WITH delays AS (
    SELECT city, timezone('UTC', ingested_at)::DATE AS ingest_date,
        CASE WHEN delivery_id = min(delivery_id) OVER (PARTITION BY event_id)
            THEN (epoch_us(ingested_at) - epoch_us(event_time)) / 1e6 END AS delay
    FROM fleet_events
), days AS (
    SELECT city, ingest_date, count(*) AS deliveries, count(*) - count(delay) AS redeliveries,
        count(*) FILTER (delay < 0) AS clock_ahead, list(delay ORDER BY delay) FILTER (delay >= 0) AS ordered
    FROM delays
    GROUP BY ALL
)
SELECT * EXCLUDE (ordered), ordered[(len(ordered) + 1) // 2] AS median_delay_seconds,
    ordered[(95 * len(ordered) + 99) // 100] AS p95_delay_seconds, ordered[-1] AS max_delay_seconds
FROM days
