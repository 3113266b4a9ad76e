WITH {{topic_messages}}
SELECT
    source, event_time, event_hour, usd_price,
    CASE WHEN append_time >= TIMESTAMP '2024-03-14' THEN coalesce(eur, 0) END AS eur_price
FROM routed
WHERE source = 'price'
