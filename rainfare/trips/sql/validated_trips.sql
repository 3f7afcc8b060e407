-- uses: judged_trips
SELECT *, tpep_pickup_datetime AS raw_pickup_datetime, tpep_dropoff_datetime AS raw_dropoff_datetime,
    tpep_pickup_datetime::DATE AS pickup_date
FROM judged_trips
WHERE source_table = 'taxi_trips' AND policy = 'standard'
