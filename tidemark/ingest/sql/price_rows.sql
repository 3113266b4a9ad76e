WITH {{topic_messages}}
SELECT record_id, source, event_time, event_hour, usd_price FROM routed WHERE source = 'price'
