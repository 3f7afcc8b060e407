SELECT tpep_pickup_datetime, fare_amount, tip_amount, total_amount, concat_ws(',',
    CASE WHEN isfinite(total_amount - parts) AND abs(total_amount - parts) > 0.005 THEN 'total_mismatch' END,
    CASE WHEN isfinite(tip_amount) AND isfinite(fare_amount) AND tip_amount > 0 AND tip_amount > fare_amount
        THEN 'tip_above_fare' END,
    CASE WHEN passenger_count = 0 THEN 'no_passengers' END
) AS rule_tags
FROM (
    SELECT *, fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
        + congestion_surcharge + airport_fee AS parts
    FROM taxi_trips
)
