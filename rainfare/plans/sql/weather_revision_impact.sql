-- uses: month_hours, accepted_trips, weather_conflict_resolution
WITH compared AS (
    SELECT timezone('America/New_York', pickup_hour)::DATE AS pickup_date,
        (SELECT count(*) FROM accepted_trips t WHERE t.pickup_hour = h.pickup_hour) AS trips,
        sign(used.precipitation) AS used_sign, sign(revised.precipitation) AS revised_sign,
        used_sign IS DISTINCT FROM revised_sign AS changed
    FROM month_hours h
    LEFT JOIN weather_conflict_resolution used
        ON used.series = 'nyc_provisional' AND used.observed_at = pickup_hour + INTERVAL 1 HOUR
    LEFT JOIN weather_conflict_resolution revised
        ON revised.series = 'nyc_revised' AND revised.observed_at = pickup_hour + INTERVAL 1 HOUR
)
SELECT pickup_date, sum(trips)::BIGINT AS trip_count, count(*) FILTER (changed) AS changed_hours,
    sum(if(used_sign <> revised_sign, trips, 0))::BIGINT AS reclassified_trips,
    sum(if(changed AND used_sign IS NULL, trips, 0))::BIGINT AS newly_known_trips,
    sum(if(changed AND revised_sign IS NULL, trips, 0))::BIGINT AS newly_unknown_trips,
    reclassified_trips + newly_known_trips > newly_unknown_trips AS worth_backfilling
FROM compared
GROUP BY pickup_date
