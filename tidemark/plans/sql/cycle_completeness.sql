WITH {{topic_messages}}
SELECT
    poller_id,
    time_bucket(INTERVAL 5 MINUTE, event_time) AS slot_start,
    count(*) FILTER (source = 'price') AS price_count,
    count(*) FILTER (source = 'blocktip') AS blocktip_count,
    count(*) FILTER (source = 'fees') AS fees_count,
    count(DISTINCT source) = 3 AS is_complete
FROM routed
GROUP BY ALL
