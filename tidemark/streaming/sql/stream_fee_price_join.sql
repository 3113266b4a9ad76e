WITH {{topic_messages}}
SELECT
    fee.record_id, fee.poller_id, fee.event_time, fee.fastest_fee,
    price.event_time AS price_time, price.usd_price
FROM (SELECT * FROM routed WHERE source = 'fees') AS fee
LEFT JOIN (SELECT * FROM routed WHERE usd_price > 0) AS price
    ON price.poller_id = fee.poller_id
    AND price.event_time BETWEEN fee.event_time - INTERVAL 2 MINUTE AND fee.event_time
QUALIFY row_number() OVER (
    PARTITION BY fee.record_id ORDER BY price.event_time DESC, price.usd_price DESC
) = 1
