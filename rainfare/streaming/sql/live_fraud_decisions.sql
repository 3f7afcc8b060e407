-- uses: latest_trip_records
WITH fixes AS (
    SELECT trip_id, event_id, event_time, latitude, longitude,
        avg(latitude) OVER (PARTITION BY trip_id) AS north, avg(longitude) OVER (PARTITION BY trip_id) AS east,
        2 * 3958.8 * asin(least(1, sqrt(sin(radians(latitude - north) / 2) ^ 2
            + cos(radians(north)) * cos(radians(latitude)) * sin(radians(longitude - east) / 2) ^ 2))) AS from_middle
    FROM first_deliveries
    WHERE is_fix AND trip_id IS NOT NULL AND event_type NOT IN ('refund', 'chargeback')
), false_fixes AS (
    SELECT trip_id, if(lag(from_middle) OVER w > from_middle + 1e-6, lag(event_id) OVER w, event_id) AS false_id,
        2 * 3958.8 * asin(sqrt(sin(radians(latitude - lag(latitude) OVER w) / 2) ^ 2
            + cos(radians(lag(latitude) OVER w)) * cos(radians(latitude))
            * sin(radians(longitude - lag(longitude) OVER w) / 2) ^ 2)) AS miles
    FROM fixes
    WINDOW w AS (PARTITION BY trip_id ORDER BY event_time, event_id)
    QUALIFY miles > 0.5 AND miles * 3600 > 100 * (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 1e6
), legs AS (
    SELECT trip_id, (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 1e6 AS elapsed,
        2 * 3958.8 * asin(sqrt(sin(radians(latitude - lag(latitude) OVER w) / 2) ^ 2
            + cos(radians(lag(latitude) OVER w)) * cos(radians(latitude))
            * sin(radians(longitude - lag(longitude) OVER w) / 2) ^ 2)) AS miles
    FROM fixes
    WHERE event_id NOT IN (SELECT false_id FROM false_fixes)
    WINDOW w AS (PARTITION BY trip_id ORDER BY event_time, event_id)
    QUALIFY NOT (miles > 0.5 AND miles * 3600 > 100 * elapsed)
), tracks AS (
    SELECT trip_id, sum(miles) AS track_miles, sum(elapsed) AS track_seconds FROM legs GROUP BY trip_id
), paid AS (
    SELECT trip_id, sum(total_amount) AS paid_amount
    FROM first_deliveries
    WHERE event_type = 'payment' AND isfinite(total_amount)
    GROUP BY trip_id
), bursts AS (
    SELECT trip_id
    FROM first_deliveries, range(3) AS earlier (steps)
    WHERE event_type = 'payment' AND card_token IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY card_token, floor(epoch(event_time) / 600) - steps) >= 3
), signalled AS (
    SELECT trip_id, vehicle_id, city, trip_distance / nullif(track_miles, 0) AS meter_ratio, total_amount, paid_amount,
        concat_ws(',',
            CASE WHEN rejection_reasons = '' AND track_seconds >= 0.8::DOUBLE * duration AND meter_ratio > 2
                THEN 'padded_meter' END,
            CASE WHEN rejection_reasons <> '' THEN 'implausible_record' END,
            CASE WHEN trip_id IN (SELECT trip_id FROM false_fixes) THEN 'impossible_move' END,
            CASE WHEN abs(paid_amount - total_amount) > 0.005 THEN 'payment_mismatch' END,
            CASE WHEN c.currency IS NULL THEN 'unlisted_city' END,
            CASE WHEN t.currency <> c.currency THEN 'foreign_currency' END,
            CASE WHEN trip_id IN (SELECT trip_id FROM bursts) THEN 'card_burst' END
        ) AS signals
    FROM latest_trip_records t
    LEFT JOIN tracks USING (trip_id)
    LEFT JOIN paid USING (trip_id)
    LEFT JOIN cities c USING (city)
)
SELECT trip_id, vehicle_id, city,
    CASE WHEN regexp_matches(signals, 'padded_meter|card_burst') THEN 'hold' WHEN signals <> '' THEN 'review'
        ELSE 'pass' END AS decision,
    signals, meter_ratio, total_amount, paid_amount
FROM signalled
