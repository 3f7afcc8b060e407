-- uses: receipt_reconciliation
SELECT trip_id, receipt_version, total_amount, false AS is_new, NULL::VARCHAR AS idempotency_key FROM receipts
UNION ALL
SELECT trip_id, coalesce(receipt_version, 0) + 1 AS added, trip_amount, true, concat('receipt-', trip_id, '-', added)
FROM receipt_reconciliation
WHERE finding IN ('missing_receipt', 'amount_differs')
