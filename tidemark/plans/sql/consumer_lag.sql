SELECT
    group_name,
    partition_id,
    max(log_offset) + 1 AS end_offset,
    count(*) FILTER (log_offset >= next_offset) AS pending_records,
    coalesce(sum(strlen(msg_value)) FILTER (log_offset >= next_offset), 0)::BIGINT AS pending_bytes,
    min(append_time) FILTER (log_offset >= next_offset) AS oldest_pending
FROM group_offsets LEFT JOIN topic_records USING (partition_id)
GROUP BY ALL
