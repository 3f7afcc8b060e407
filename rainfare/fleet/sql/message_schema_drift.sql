-- uses: message_fields
SELECT schema_version, field_name,
    CASE WHEN number IS NOT NULL THEN 'number' WHEN text IS NOT NULL THEN 'string' ELSE lower(type) END AS json_type,
    count(*) AS message_count, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM message_fields
LEFT JOIN (SELECT message_id, whole AS schema_version FROM message_fields WHERE field_name = 'schema_version')
    USING (message_id)
GROUP BY ALL
