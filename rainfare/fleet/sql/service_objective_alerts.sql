-- uses: latest_trip_records, city_trips_enriched, answered_commands
WITH outcomes (objective, target, city, instant, went_well) AS (
    SELECT 'prompt_ingestion', 0.9, city, ingested_at, ingested_at <= event_time + INTERVAL 5 MINUTE
    FROM first_deliveries
    WHERE event_time <= ingested_at
    UNION ALL
    SELECT 'valid_trip_records', 0.95, city, event_time, rejection_reasons = '' FROM latest_trip_records
    UNION ALL
    SELECT 'weather_coverage', 0.95, city, event_time, temperature_2m IS NOT NULL AND precipitation IS NOT NULL
    FROM city_trips_enriched JOIN latest_trip_records USING (trip_id, city)
    UNION ALL
    SELECT 'prompt_receipts', 0.9, city, created_at, delivered_at <= created_at + INTERVAL 1 HOUR FROM receipts
    UNION ALL
    SELECT 'command_acknowledgement', 0.75, city, issued_at, acked_at <= expires_at FROM answered_commands
), daily AS (
    SELECT objective, city, timezone('UTC', instant)::DATE AS service_date, target::DOUBLE AS target,
        count(*) AS cases, count(*) FILTER (went_well) AS good_cases
    FROM outcomes
    GROUP BY ALL
)
SELECT *, good_cases / cases AS attainment, sum(good_cases) OVER recent / sum(cases) OVER recent AS weekly_attainment,
    CASE WHEN attainment >= target THEN 'met' WHEN weekly_attainment < target THEN 'alert' ELSE 'warning' END AS status
FROM daily
WINDOW recent AS (PARTITION BY objective, city ORDER BY service_date RANGE INTERVAL 6 DAY PRECEDING)
