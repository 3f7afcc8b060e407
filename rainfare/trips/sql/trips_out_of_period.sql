-- uses: validated_trips
SELECT vendor_id, raw_pickup_datetime, raw_dropoff_datetime, total_amount, rejection_reasons
FROM validated_trips
WHERE raw_pickup_datetime < TIMESTAMP '2024-01-01' OR raw_pickup_datetime >= TIMESTAMP '2024-02-01'
