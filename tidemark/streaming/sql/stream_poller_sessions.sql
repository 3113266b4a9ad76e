WITH breaks AS (
    SELECT
        poller_id,
        append_time,
        append_time - lag(append_time) OVER (PARTITION BY poller_id ORDER BY append_time)
            > INTERVAL 15 MINUTE AS is_break
    FROM topic_records
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (is_break) OVER (PARTITION BY poller_id ORDER BY append_time) AS number
    FROM breaks
)
SELECT
    poller_id, min(append_time) AS session_start, max(append_time) AS session_end,
    count(*) AS record_count
FROM numbered
GROUP BY poller_id, number
