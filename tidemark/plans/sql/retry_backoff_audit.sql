WITH attempts AS (SELECT DISTINCT * FROM poll_responses)
SELECT
    own.cycle_id,
    own.endpoint,
    own.attempt,
    own.poller_id,
    own.fetched_ms - own.latency_ms - earlier.fetched_ms AS wait_ms,
    1000 << least(own.attempt - 2, 4) AS due_ms,
    CASE
        WHEN own.attempt > 6 THEN 'over_limit'
        WHEN earlier.attempt IS NULL THEN 'no_predecessor'
        WHEN earlier.status IS DISTINCT FROM 429 THEN 'not_retryable'
        WHEN wait_ms IS NULL THEN 'unknown_wait'
        WHEN wait_ms < due_ms THEN 'too_early'
        ELSE 'ok'
    END AS verdict
FROM (SELECT * FROM attempts WHERE attempt >= 2) AS own
LEFT JOIN attempts AS earlier
    ON earlier.cycle_id = own.cycle_id
    AND earlier.endpoint = own.endpoint
    AND earlier.attempt = own.attempt - 1
