-- uses: accepted_trips, weather_conflict_resolution
WITH assigned AS (
    SELECT *, if(day(pickup_date) BETWEEN 8 AND 21, 'nyc_revised', 'nyc_provisional') AS series,
        pickup_hour + INTERVAL 1 HOUR AS observed_at
    FROM accepted_trips
)
SELECT pickup_date,
    CASE sign(precipitation) WHEN 1 THEN 'Precipitation' WHEN 0 THEN 'No precipitation' ELSE 'Unknown' END
        AS weather_category,
    series, count(*) AS trip_count, avg(total_amount) AS average_total_amount
FROM assigned LEFT JOIN weather_conflict_resolution USING (series, observed_at)
GROUP BY ALL
