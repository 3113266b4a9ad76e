WITH {{topic_messages}}
SELECT
    record_id, source, event_time, event_hour,
    fastest_fee, half_hour_fee, hour_fee, economy_fee, minimum_fee
FROM routed
WHERE source = 'fees'
