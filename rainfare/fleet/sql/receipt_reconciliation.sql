-- uses: valid_fleet_trips
WITH highest AS (
    SELECT * FROM receipts QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY receipt_version DESC) = 1
)
SELECT trip_id, CASE
        WHEN r.trip_id IS NULL THEN 'missing_receipt'
        WHEN t.trip_id IS NULL THEN 'no_valid_trip'
        WHEN isfinite(r.total_amount) IS NOT TRUE OR abs(r.total_amount - t.total_amount) > 0.005 THEN 'amount_differs'
        WHEN delivered_at IS NULL THEN 'undelivered'
    END AS finding,
    t.total_amount AS trip_amount, receipt_version, r.total_amount AS receipt_amount
FROM valid_fleet_trips t FULL JOIN highest r USING (trip_id)
WHERE finding IS NOT NULL
