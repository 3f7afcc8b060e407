-- uses: accepted_trips
WITH ends AS (
    SELECT pu_location_id AS zone_id, tpep_pickup_datetime AS wall_clock, true AS pickup FROM accepted_trips
    UNION ALL
    SELECT do_location_id, tpep_dropoff_datetime, false FROM accepted_trips
), hours AS (
    SELECT zone_id, date_trunc('hour', wall_clock) AS local_hour, count(*) FILTER (pickup) AS pickups,
        count(*) FILTER (NOT pickup) AS dropoffs
    FROM ends
    WHERE zone_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, dropoffs - pickups AS net_inflow,
    (sum(dropoffs - pickups) OVER (PARTITION BY zone_id, local_hour::DATE ORDER BY local_hour))::BIGINT AS day_balance
FROM hours
