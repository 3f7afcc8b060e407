-- uses: first_deliveries
WITH marked AS (
    SELECT *, epoch_us(ingested_at) - epoch_us(event_time) > 300000000 AS buffered FROM first_deliveries
), runs AS (
    SELECT *, count(*) FILTER (NOT buffered) OVER (PARTITION BY vehicle_id ORDER BY event_time, event_id) AS run
    FROM marked
)
SELECT vehicle_id, row_number() OVER (PARTITION BY vehicle_id ORDER BY run) AS period_number,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time, count(*) AS buffered_events,
    max(ingested_at) AS caught_up_at
FROM runs
WHERE buffered
GROUP BY vehicle_id, run
