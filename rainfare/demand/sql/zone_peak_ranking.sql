-- uses: accepted_trips
WITH counts AS (
    SELECT weekday, hour_of_day, pu_location_id, count(*) AS trip_count
    FROM accepted_trips
    WHERE pu_location_id IS NOT NULL
    GROUP BY ALL
)
SELECT weekday, hour_of_day,
    (row_number() OVER (PARTITION BY weekday, hour_of_day ORDER BY trip_count DESC, pu_location_id))::INT AS zone_rank,
    pu_location_id, zone_name, trip_count,
    trip_count / sum(trip_count) OVER (PARTITION BY weekday, hour_of_day) AS share
FROM counts LEFT JOIN taxi_zones ON zone_id = pu_location_id
QUALIFY zone_rank <= 5
