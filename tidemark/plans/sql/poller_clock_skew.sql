WITH {{topic_messages}},
offsets AS (
    SELECT *, (epoch_us(event_time) - epoch_us(append_time)) // 1000000 AS seconds FROM routed
)
SELECT
    poller_id,
    append_time::DATE AS append_day,
    count(*) AS messages,
    count(*) FILTER (seconds > 60) AS ahead,
    count(*) FILTER (seconds < -60) AS behind,
    quantile_disc(seconds, 0.5) AS median_offset_seconds,
    abs(median_offset_seconds) > 60 AS clock_is_off
FROM offsets
GROUP BY poller_id, append_day
