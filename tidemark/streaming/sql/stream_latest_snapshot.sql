WITH {{topic_messages}}
SELECT poller_id, record_id, {{typed_columns}}
FROM routed
QUALIFY
    row_number() OVER (PARTITION BY poller_id, source ORDER BY event_time DESC, record_id DESC) = 1
