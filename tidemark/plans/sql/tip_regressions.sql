WITH compared AS (
    SELECT
        event_time,
        block_height,
        max(block_height) OVER (
            ORDER BY event_time RANGE INTERVAL 60 MINUTE PRECEDING EXCLUDE GROUP
        ) AS recent_top
    FROM tip_samples
    WHERE block_height > 0
)
SELECT *, recent_top - block_height AS depth, count(*) AS samples
FROM compared
WHERE block_height < recent_top
GROUP BY ALL
