WITH {{topic_messages}}
SELECT
    source,
    name AS field_path,
    CASE
        WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type)
        WHEN type = 'VARCHAR' THEN 'string'
        ELSE 'number'
    END AS json_type,
    count(DISTINCT record_id) AS messages,
    min(append_time) AS first_seen,
    max(append_time) AS last_seen
FROM routed JOIN payload_fields USING (record_id)
GROUP BY ALL
