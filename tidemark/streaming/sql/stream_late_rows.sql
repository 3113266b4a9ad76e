WITH {{topic_messages}}
SELECT
    source,
    event_hour,
    count(*) AS messages,
    count(*) FILTER (append_time > event_time + INTERVAL 10 MINUTE) AS late_messages,
    max(epoch_us(append_time) - epoch_us(event_time)) / 1e6 AS max_delay_seconds
FROM routed
GROUP BY ALL
