WITH {{topic_messages}}
SELECT
    tag,
    verdict,
    count(*) AS messages,
    sum(coalesce(strlen(msg_value), 0))::BIGINT AS value_bytes,
    max(coalesce(strlen(msg_value), 0)) AS max_bytes,
    count(*) FILTER (msg_key IS DISTINCT FROM tag) AS key_mismatches,
    min(append_time) AS first_append,
    max(append_time) AS last_append
FROM messages
GROUP BY ALL
