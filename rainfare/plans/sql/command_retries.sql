WITH answered AS (
    SELECT *, (
        SELECT min(ingested_at) FROM fleet_events e
        WHERE event_type = 'command_ack' AND e.command_id = c.command_id AND e.vehicle_id = c.vehicle_id
            AND ingested_at >= issued_at
    ) AS ack_received_at
    FROM vehicle_commands c
), tries AS (
    SELECT command_id, attempted_at, count(*) FILTER (outcome = 'delivered') = 0 AS failed,
        attempted_at >= issued_at AND attempted_at < least(expires_at, ack_received_at) AS while_open
    FROM delivery_attempts JOIN answered USING (command_id)
    GROUP BY command_id, attempted_at, while_open
), history AS (
    SELECT command_id, vehicle_id, expires_at, ack_received_at, count(attempted_at) AS logged_attempts,
        count(*) FILTER (failed) AS failed_attempts, count(*) FILTER (NOT while_open) AS needless_attempts,
        coalesce(max(attempted_at) FILTER (while_open), min(issued_at)) AS since
    FROM answered LEFT JOIN tries USING (command_id)
    GROUP BY ALL
), resent AS (
    SELECT command_id, since + to_seconds(15 * 2 ^ doublings) AS resend_at
    FROM history, range(30) AS waits (doublings)
    WHERE resend_at < least(expires_at, ack_received_at)
)
SELECT command_id, vehicle_id, if(ack_received_at <= expires_at, 'acknowledged', 'expired') AS status, ack_received_at,
    logged_attempts, failed_attempts, needless_attempts, count(resend_at) AS resends, max(resend_at) AS last_resend_at,
    logged_attempts + count(resend_at) AS total_attempts
FROM history LEFT JOIN resent USING (command_id)
GROUP BY command_id, vehicle_id, status, ack_received_at, logged_attempts, failed_attempts, needless_attempts
