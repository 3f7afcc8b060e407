-- The last value of each top-level field of the bodies that are JSON objects.
WITH objects AS MATERIALIZED (
    SELECT * FROM gateway_messages WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
)
SELECT message_id, received_at, f.key AS field_name, f.value, f.type,
    CASE WHEN f.type IN ('BIGINT', 'UBIGINT') THEN try_cast(f.value::VARCHAR AS BIGINT) END AS whole,
    CASE WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(f.value::VARCHAR AS DOUBLE) END AS number,
    CASE WHEN f.type = 'VARCHAR' THEN f.value ->> '$' END AS text
FROM objects, LATERAL json_each(body) f
QUALIFY row_number() OVER (PARTITION BY message_id, f.key ORDER BY f.id DESC) = 1
