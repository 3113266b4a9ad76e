WITH final AS (
    SELECT cycle_id, list(endpoint) AS endpoints
    FROM ({{responses_admit}}) AS settled
    WHERE outcome = 'admitted' AND attempt = (
        SELECT count(DISTINCT attempt)
        FROM poll_responses
        WHERE cycle_id = settled.cycle_id AND endpoint = settled.endpoint
            AND attempt BETWEEN 1 AND settled.attempt
    )
    GROUP BY cycle_id
)
SELECT cycle_id, msg_key, msg_value
FROM ({{publish_feeds}}) JOIN final USING (cycle_id)
WHERE list_has_all(
    endpoints,
    ['price', 'tip_height', 'tip_hash', 'fees']
        [:CASE msg_key WHEN 'price' THEN 1 WHEN 'blocktip' THEN 3 ELSE 4 END]
)
