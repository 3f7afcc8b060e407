WITH checks AS (
    SELECT city,
        timezone('UTC', unnest(range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-01', INTERVAL 1 HOUR))) AS checked_at
    FROM (SELECT DISTINCT city FROM receipts)
)
SELECT c.city, checked_at, count(receipt_id) AS pending_receipts,
    (epoch_us(checked_at) - epoch_us(min(created_at))) / 1e6 AS oldest_age_seconds
FROM checks c LEFT JOIN receipts r
    ON r.city IS NOT DISTINCT FROM c.city AND created_at <= checked_at
        AND coalesce(delivered_at, 'infinity') > checked_at
GROUP BY 1, 2
