WITH {{topic_messages}}
SELECT
    record_id, tag AS source, verdict, reason,
    CASE verdict WHEN 'routed' THEN coalesce(millis, 0) END AS timestamp_ms, data
FROM messages
