WITH settled AS (
    SELECT *
    FROM poll_responses
    WHERE attempt BETWEEN 1 AND 6 AND status IS DISTINCT FROM 429
    QUALIFY row_number() OVER (PARTITION BY cycle_id, endpoint ORDER BY attempt) = 1
)
SELECT
    cycle_id,
    endpoint,
    CASE
        WHEN attempt IS NULL THEN 'throttled'
        WHEN status IS NULL THEN 'no_response'
        WHEN status = 200 THEN 'admitted'
        ELSE 'http_error'
    END AS outcome,
    attempt,
    status,
    fetched_ms,
    CASE WHEN status = 200 THEN regexp_replace(coalesce(body, ''), '[\r\n]', '', 'g') END AS body
FROM (SELECT DISTINCT cycle_id, endpoint FROM poll_responses)
LEFT JOIN settled USING (cycle_id, endpoint)
