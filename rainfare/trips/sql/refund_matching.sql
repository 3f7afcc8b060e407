SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id,
    abs(total_amount) AS amount,
    count(*) FILTER (total_amount < 0) AS refund_count,
    count(*) FILTER (total_amount > 0) AS charge_count,
    greatest(refund_count - charge_count, 0) AS unmatched_refunds
FROM taxi_trips
WHERE isfinite(total_amount)
GROUP BY 1, 2, 3, 4, 5, 6
HAVING refund_count > 0
