WITH carried AS (
    SELECT
        *,
        time_bucket(INTERVAL 5 MINUTE, event_time) + to_minutes(5 * unnest(range(13))) AS grid_time
    FROM ({{stored_rows}})
    WHERE usd_price > 0 OR block_height > 0 OR fastest_fee > 0
)
SELECT
    grid_time,
    last(usd_price ORDER BY event_time, usd_price) FILTER (feed = 'price') AS usd_price,
    last(block_height ORDER BY event_time, block_height) FILTER (feed = 'blocktip') AS block_height,
    last(fastest_fee ORDER BY event_time, fastest_fee) FILTER (feed = 'fees') AS fastest_fee
FROM carried
WHERE grid_time BETWEEN event_time AND event_time + INTERVAL 60 MINUTE
GROUP BY grid_time
