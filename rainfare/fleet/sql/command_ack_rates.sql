-- uses: answered_commands
SELECT city, timezone('UTC', issued_at)::DATE AS issue_date, count(*) AS commands,
    count(*) FILTER (acked_at <= expires_at) AS acked_in_time,
    count(*) FILTER (acked_at > expires_at) AS acked_after_expiry,
    count(*) FILTER (acked_at IS NULL) AS never_acked,
    acked_in_time / count(*) AS ack_rate,
    avg((epoch_us(acked_at) - epoch_us(issued_at)) / 1e6) FILTER (acked_at <= expires_at) AS average_ack_seconds
FROM answered_commands
GROUP BY 1, 2
