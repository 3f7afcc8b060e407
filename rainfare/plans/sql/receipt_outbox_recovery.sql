WITH tries AS (
    SELECT receipt_id, attempted_at, idempotency_key, outcome, min(log_id) AS log_id FROM delivery_attempts GROUP BY ALL
), logged AS (
    SELECT receipt_id, trip_id, receipt_version, delivered_at, count(attempted_at) AS attempts,
        count(DISTINCT idempotency_key) FILTER (outcome = 'delivered')
            + count(*) FILTER (outcome = 'delivered' AND idempotency_key IS NULL) AS copies_delivered,
        bool_or(outcome = 'refused') AS refused,
        first(idempotency_key ORDER BY attempted_at, log_id) FILTER (idempotency_key IS NOT NULL) AS original_key
    FROM receipts LEFT JOIN tries USING (receipt_id)
    GROUP BY ALL
)
SELECT receipt_id, trip_id, receipt_version, attempts, copies_delivered,
    CASE
        WHEN copies_delivered >= 2 THEN 'duplicated'
        WHEN copies_delivered = 1 OR delivered_at IS NOT NULL THEN 'delivered'
        WHEN receipt_version < max(receipt_version) OVER (PARTITION BY trip_id) THEN 'superseded'
        WHEN refused THEN 'dead_letter'
        ELSE 'retry'
    END AS status,
    original_key
FROM logged
