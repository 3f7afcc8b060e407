-- uses: judged_trips
-- The reasons follow from five fields, so trips that agree in those can be counted together.
WITH alike AS (
    SELECT count(*) FILTER (policy = 'wider') AS trips,
        any_value(rejection_reasons) FILTER (policy = 'standard') AS original,
        any_value(rejection_reasons) FILTER (policy = 'wider') AS replayed
    FROM judged_trips
    WHERE source_table = 'taxi_trips'
    GROUP BY tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, total_amount
)
SELECT replayed AS rejection_reasons, if(replayed = '', 'accepted', 'quarantine') AS store,
    sum(trips)::BIGINT AS trip_count, sum(if(original <> replayed, trips, 0))::BIGINT AS changed_count
FROM alike
GROUP BY ALL
