SELECT
    endpoint,
    fetched_ms - (fetched_ms % 3600000 + 3600000) % 3600000 AS hour_start_ms,
    count(*) AS attempts,
    count(*) FILTER (status = 200) AS succeeded,
    count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (status IS NULL) AS unanswered,
    count(*) FILTER (status NOT IN (200, 429)) AS failed,
    count(DISTINCT poller_id) AS pollers,
    list(latency_ms ORDER BY latency_ms)[ceil(0.5 * count(latency_ms))::BIGINT] AS p50_latency_ms,
    list(latency_ms ORDER BY latency_ms)[ceil(0.95 * count(latency_ms))::BIGINT] AS p95_latency_ms
FROM (SELECT DISTINCT * FROM poll_responses)
GROUP BY ALL
