-- uses: card_payment_windows
SELECT card_token, window_start, count(DISTINCT event_id) AS payment_count, count(DISTINCT trip_id) AS trip_count
FROM card_payment_windows
GROUP BY ALL
HAVING payment_count >= 3
