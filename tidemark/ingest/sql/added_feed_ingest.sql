WITH {{topic_messages}}
SELECT
    record_id, tag AS source, event_time, event_hour,
    coalesce(transactions, 0) AS tx_count, coalesce(vsize, 0) AS total_vsize
FROM messages
WHERE tag = 'backlog' AND flaw IS NULL
