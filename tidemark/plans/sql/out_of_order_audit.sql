WITH {{topic_messages}}
SELECT
    partition_id,
    log_offset,
    event_time,
    max(event_time) OVER (
        PARTITION BY partition_id ORDER BY log_offset RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    ) AS high_mark,
    (epoch_us(high_mark) - epoch_us(event_time)) / 1e6 AS behind_seconds
FROM routed
QUALIFY behind_seconds > 600
