WITH {{topic_messages}}
SELECT source, coalesce(millis, 0) AS timestamp_ms, exact_usd AS bitcoin_usd
FROM routed
WHERE source = 'price'
