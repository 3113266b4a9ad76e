WITH steps AS (
    SELECT DISTINCT
        cycle_id,
        unnest(['price', 'tip_height', 'tip_hash', 'fees', NULL]) AS endpoint,
        unnest([1, 2, 3, 4, 5]) AS step,
        unnest([3, 2, 2, 1, 0]) AS lost
    FROM poll_responses
),
endings AS (
    SELECT
        endpoint AS stopped_at, lost,
        CASE step WHEN 5 THEN 'complete' ELSE coalesce(outcome, 'missing') END AS ending
    FROM steps LEFT JOIN ({{responses_admit}}) USING (cycle_id, endpoint)
    WHERE outcome IS DISTINCT FROM 'admitted'
    QUALIFY row_number() OVER (PARTITION BY cycle_id ORDER BY step) = 1
)
SELECT stopped_at, ending AS outcome, count(*) AS cycles, sum(lost)::BIGINT AS messages_lost
FROM endings
GROUP BY ALL
