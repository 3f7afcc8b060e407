-- uses: first_deliveries
WITH stages AS (
    SELECT trip_id,
        min(event_time) FILTER (event_type = 'trip_started') AS started_at,
        min(event_time) FILTER (event_type = 'trip_completed') AS completed_at,
        min(event_time) FILTER (event_type = 'payment') AS paid_at,
        count(*) FILTER (event_type = 'trip_started') AS starts,
        count(*) FILTER (event_type = 'trip_completed') AS completions,
        count(*) FILTER (event_type = 'payment') AS payments,
        count(*) FILTER (event_type IN ('refund', 'chargeback')) AS reversals,
        concat_ws(',',
            CASE WHEN starts = 0 THEN 'no_start' END,
            CASE WHEN completions = 0 THEN 'no_completion' END,
            CASE WHEN starts > 1 THEN 'repeated_start' END,
            CASE WHEN completions > 1 THEN 'repeated_completion' END,
            CASE WHEN completed_at < started_at THEN 'completed_before_start' END,
            CASE WHEN completions > 0 AND payments = 0 THEN 'unpaid' END,
            CASE WHEN payments > 1
                AND sum(total_amount) FILTER (event_type = 'payment' AND isfinite(total_amount)) - max(total_amount)
                    FILTER (event_type IN ('trip_completed', 'trip_corrected') AND isfinite(total_amount)) > 0.005
                THEN 'repeated_payment' END,
            CASE WHEN paid_at < started_at THEN 'paid_before_start' END,
            CASE WHEN reversals > 0 AND payments = 0 THEN 'reversal_without_payment' END,
            CASE WHEN count(DISTINCT vehicle_id) > 1 THEN 'several_vehicles' END
        ) AS findings
    FROM first_deliveries
    WHERE trip_id IS NOT NULL
    GROUP BY trip_id
)
SELECT * FROM stages WHERE findings <> ''
