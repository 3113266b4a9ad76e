WITH {{topic_messages}},
starts AS (
    SELECT
        known.partition_id,
        coalesce(
            (
                SELECT max(next_offset) FROM group_offsets
                WHERE partition_id = known.partition_id AND group_name = 'audit_export'
            ),
            (SELECT min(log_offset) FROM topic_records WHERE partition_id = known.partition_id),
            0
        ) AS start_offset
    FROM (
        SELECT partition_id FROM topic_records UNION SELECT partition_id FROM group_offsets
    ) AS known
)
SELECT
    starts.partition_id,
    start_offset,
    coalesce(max(log_offset) + 1, start_offset) AS committed_offset,
    count(*) FILTER (verdict = 'routed') AS rows_stored,
    count(*) FILTER (verdict = 'unrouted') AS unrouted,
    count(*) FILTER (verdict = 'bad') AS quarantined
FROM starts
LEFT JOIN messages ON messages.partition_id = starts.partition_id AND log_offset >= start_offset
GROUP BY starts.partition_id, start_offset
