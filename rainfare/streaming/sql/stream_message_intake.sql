-- uses: message_fields
WITH fields AS (
    SELECT message_id,
        max(whole) FILTER (field_name = 'schema_version') AS version,
        max(whole) FILTER (field_name = 'event_id') AS event_id,
        max(whole) FILTER (field_name = 'trip_id') AS trip_id,
        max(whole) FILTER (field_name = 'vehicle_id') AS vehicle_id,
        max(text) FILTER (field_name = 'city') AS city,
        try_cast(max(text) FILTER (field_name = 'event_time' AND regexp_full_match(
            text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)')) AS TIMESTAMPTZ) AS event_time,
        max(number) FILTER (field_name = 'trip_distance') AS trip_distance,
        max(number) FILTER (field_name = 'total_amount') AS top_amount,
        any_value(value) FILTER (field_name = 'fare' AND type = 'OBJECT') AS fare
    FROM message_fields
    GROUP BY message_id
), judged AS (
    SELECT message_id, CASE
        WHEN json_valid(body) IS NOT TRUE THEN 'malformed'
        WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
        WHEN (version IN (1, 2)) IS NOT TRUE THEN 'unsupported_version'
        WHEN event_id IS NULL OR trip_id IS NULL OR vehicle_id IS NULL THEN 'missing_id'
        WHEN event_time IS NULL THEN 'bad_time'
        ELSE 'ok' END AS status
    FROM gateway_messages LEFT JOIN fields USING (message_id)
)
SELECT j.*, event_id, trip_id, vehicle_id, city, event_time, trip_distance,
    if(version = 1, top_amount, try_cast((fare -> 'total_amount')::VARCHAR AS DOUBLE)) AS total_amount,
    CASE WHEN version = 2 AND json_type(fare, 'currency') = 'VARCHAR' THEN fare ->> 'currency' END AS currency
FROM judged j LEFT JOIN fields f ON f.message_id = j.message_id AND status = 'ok'
