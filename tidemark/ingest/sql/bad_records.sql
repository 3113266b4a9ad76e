WITH {{topic_messages}}
SELECT record_id, partition_id, log_offset, reason, msg_value FROM messages WHERE verdict = 'bad'
