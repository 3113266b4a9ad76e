WITH {{topic_messages}}
SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start, {{candle_columns}}
FROM routed
WHERE usd_price > 0
GROUP BY ALL
