WITH {{topic_messages}}
SELECT
    block_height,
    min(event_time) AS first_seen,
    first(block_hash ORDER BY event_time, block_hash) AS first_hash,
    max(event_time) AS last_seen,
    last(block_hash ORDER BY event_time, block_hash) AS last_hash,
    count(*) AS sightings,
    count(DISTINCT block_hash) > 1 AS contested
FROM routed
WHERE block_height > 0 AND regexp_full_match(block_hash, '[0-9a-f]{64}')
GROUP BY block_height
