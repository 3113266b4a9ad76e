WITH {{topic_messages}}
SELECT partition_id, log_offset, {{typed_columns}}
FROM routed JOIN group_offsets USING (partition_id)
WHERE group_name = 'table_writer' AND log_offset >= next_offset
