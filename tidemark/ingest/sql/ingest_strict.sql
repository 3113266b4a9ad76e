WITH {{topic_messages}},
placed AS (
    SELECT *, min(log_offset) FILTER (verdict = 'bad') OVER (PARTITION BY partition_id) AS halt
    FROM messages
)
SELECT
    partition_id,
    halt IS NOT NULL AS failed,
    halt AS bad_offset,
    min(reason) FILTER (log_offset = halt) AS reason,
    count(*) FILTER (verdict = 'routed' AND (halt IS NULL OR log_offset < halt)) AS rows_stored,
    count(*) FILTER (verdict = 'unrouted' AND (halt IS NULL OR log_offset < halt)) AS unrouted,
    count(*) FILTER (log_offset >= halt) AS waiting
FROM placed
GROUP BY partition_id, halt
