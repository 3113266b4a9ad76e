WITH {{topic_messages}}
SELECT
    record_id, source, event_time, event_hour,
    CASE tag WHEN 'price' THEN usd END AS usd_price,
    CASE tag WHEN 'blocktip' THEN height END AS block_height,
    CASE tag WHEN 'blocktip' THEN hash_string END AS block_hash,
    CASE tag WHEN 'fees' THEN fastest END AS fastest_fee,
    CASE tag WHEN 'fees' THEN half_hour END AS half_hour_fee,
    CASE tag WHEN 'fees' THEN full_hour END AS hour_fee,
    CASE tag WHEN 'fees' THEN economy END AS economy_fee,
    CASE tag WHEN 'fees' THEN minimum END AS minimum_fee
FROM routed
WHERE millis IS NOT NULL
