WITH {{topic_messages}}
SELECT record_id, source, event_time, event_hour, block_height, block_hash
FROM routed
WHERE source = 'blocktip'
