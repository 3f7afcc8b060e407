-- uses: latest_trip_records
WITH money AS (
    SELECT trip_id, last(city ORDER BY event_time, event_id) AS paid_in,
        count(*) FILTER (event_type = 'payment') AS payments,
        sum(total_amount) FILTER (event_type = 'payment') AS paid,
        sum(total_amount) FILTER (event_type <> 'payment') AS reversed,
        list(DISTINCT coalesce(e.currency, c.currency)) AS currencies
    FROM first_deliveries e LEFT JOIN cities c USING (city)
    WHERE event_type IN ('payment', 'refund', 'chargeback') AND trip_id IS NOT NULL AND isfinite(total_amount)
    GROUP BY trip_id
), compared AS (
    SELECT trip_id, coalesce(city, paid_in) AS city, if(rejection_reasons = '', total_amount, NULL) AS billed_amount,
        coalesce(payments, 0) AS payment_count, coalesce(paid, 0) AS paid_amount,
        coalesce(reversed, 0) AS reversed_amount,
        len(list_distinct(currencies || [coalesce(t.currency, c.currency)])) > 1
            AND coalesce(t.currency, c.currency) IS NOT NULL AS mixed
    FROM latest_trip_records t LEFT JOIN cities c USING (city) FULL JOIN money USING (trip_id)
)
SELECT trip_id, city,
    CASE
        WHEN billed_amount IS NULL AND (paid_amount <> 0 OR reversed_amount <> 0) THEN 'no_valid_trip'
        WHEN billed_amount IS NOT NULL AND mixed THEN 'currency_mismatch'
        WHEN payment_count = 0 AND billed_amount > 0.005 THEN 'unpaid'
        WHEN billed_amount - paid_amount > 0.005 THEN 'underpaid'
        WHEN paid_amount - billed_amount > 0.005 THEN 'overpaid'
        WHEN reversed_amount - paid_amount > 0.005 THEN 'reversed_beyond_payment'
    END AS finding,
    billed_amount, payment_count, paid_amount, reversed_amount
FROM compared
WHERE finding IS NOT NULL
