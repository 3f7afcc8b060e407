-- uses: validated_trips
WITH days AS (
    SELECT vendor_id, pickup_date, count(*) AS raw_trips, count(*) FILTER (rejection_reasons <> '') AS rejected_trips
    FROM validated_trips
    GROUP BY ALL
), rates AS (
    SELECT *, rejected_trips / raw_trips AS rejection_rate, (
        SELECT sum(b.rejected_trips) / sum(b.raw_trips)
        FROM days b
        WHERE b.vendor_id IS NOT DISTINCT FROM d.vendor_id AND d.pickup_date - b.pickup_date BETWEEN 1 AND 7
    ) AS baseline_rate
    FROM days d
)
SELECT *, (rejection_rate > 2 * baseline_rate) IS TRUE AS alert FROM rates
