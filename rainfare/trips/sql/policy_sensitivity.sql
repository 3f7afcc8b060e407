-- uses: validated_trips
-- The added row neither passes nor fails, and keeps every policy in the result when the table is empty.
WITH padded AS (SELECT * FROM validated_trips UNION ALL BY NAME SELECT NULL AS rejection_reasons),
by_distance AS (SELECT *, unnest([50, 200, 500]) AS max_distance_miles FROM padded),
by_duration AS (SELECT *, unnest([3, 24, 48]) AS max_duration_hours FROM by_distance),
by_speed AS (SELECT *, unnest([60, 100, 150]) AS max_speed_mph FROM by_duration),
judged AS (
    SELECT *, NOT regexp_matches(rejection_reasons, 'invalid|outside|non_positive')
        AND trip_distance <= max_distance_miles AND trip_duration_seconds <= max_duration_hours * 3600
        AND average_speed_mph <= max_speed_mph AS passes
    FROM by_speed
)
SELECT max_distance_miles, max_duration_hours, max_speed_mph,
    count(*) FILTER (passes) AS accepted_trips, count(*) FILTER (NOT passes) AS rejected_trips,
    avg(total_amount) FILTER (passes) AS average_total_amount,
    avg(trip_distance) FILTER (passes) AS average_trip_distance
FROM judged
GROUP BY ALL
