-- The row that is no trip keeps every column in the result when the table is empty.
SELECT column_name,
    count(*) FILTER (is_trip AND v IS NULL) AS null_count,
    count(*) FILTER (isnan(v)) AS nan_count,
    count(*) FILTER (isinf(v)) AS infinite_count,
    count(*) FILTER (isfinite(v)) AS finite_count,
    count(*) FILTER (isfinite(v) AND v < 0) AS negative_count,
    min(v) FILTER (isfinite(v)) AS finite_min,
    max(v) FILTER (isfinite(v)) AS finite_max
FROM (SELECT *, true AS is_trip FROM taxi_trips UNION ALL BY NAME SELECT false AS is_trip)
UNPIVOT INCLUDE NULLS (v FOR column_name IN (
    passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, congestion_surcharge, airport_fee, total_amount))
GROUP BY column_name
