WITH tips AS ({{valid_tips}}),
sides AS (
    SELECT 'height' AS kind, block_height::VARCHAR AS subject, block_hash AS partner, event_time
    FROM tips
    UNION ALL
    SELECT 'hash', block_hash, block_height::VARCHAR, event_time FROM tips
)
SELECT
    kind, subject, count(DISTINCT partner) AS partners, count(*) AS samples,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM sides
GROUP BY ALL
HAVING partners > 1
