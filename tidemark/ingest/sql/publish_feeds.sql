WITH admitted AS (SELECT * FROM ({{responses_admit}}) WHERE outcome = 'admitted'),
price AS (SELECT * FROM admitted WHERE endpoint = 'price'),
tip AS (
    SELECT
        cycle_id,
        hash.fetched_ms,
        json_object('height', height.body, 'hash', hash.body)::VARCHAR AS body
    FROM price
    JOIN admitted AS height USING (cycle_id)
    JOIN admitted AS hash USING (cycle_id)
    WHERE height.endpoint = 'tip_height' AND hash.endpoint = 'tip_hash'
),
completed AS (
    SELECT cycle_id, 'price' AS msg_key, fetched_ms, body FROM price
    UNION ALL
    SELECT cycle_id, 'blocktip', fetched_ms, body FROM tip
    UNION ALL
    SELECT cycle_id, 'fees', fetched_ms, body
    FROM admitted
    WHERE endpoint = 'fees' AND cycle_id IN (SELECT cycle_id FROM tip)
)
SELECT
    cycle_id,
    msg_key,
    json_object('source', msg_key, 'timestamp', fetched_ms, 'data', body)::VARCHAR AS msg_value
FROM completed
