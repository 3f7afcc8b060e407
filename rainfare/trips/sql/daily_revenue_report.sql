-- uses: validated_trips
-- Going through text rounds the amount as it is written, and not its binary neighbour.
WITH booked AS (
    SELECT pickup_date, payment_type, rejection_reasons = '' AS charge,
        try_cast(abs(total_amount)::VARCHAR AS DECIMAL(30, 2)) AS amount
    FROM validated_trips
    WHERE rejection_reasons = '' OR (rejection_reasons = 'invalid_total_amount' AND isfinite(total_amount))
), days AS (
    SELECT pickup_date, payment_type, count(*) FILTER (charge) AS charge_count,
        count(*) FILTER (NOT charge) AS refund_count,
        sum(if(charge, amount, 0)) AS gross, sum(if(charge, 0, amount)) AS refunds
    FROM booked
    GROUP BY ALL
)
SELECT pickup_date, payment_type, charge_count, refund_count, gross::DOUBLE AS gross_amount,
    refunds::DOUBLE AS refund_amount, (gross - refunds)::DOUBLE AS net_amount,
    (sum(gross - refunds) OVER (PARTITION BY payment_type ORDER BY pickup_date))::DOUBLE AS month_to_date_net
FROM days
