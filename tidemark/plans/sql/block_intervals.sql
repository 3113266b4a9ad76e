SELECT
    *,
    lag(block_height) OVER by_height AS prev_height,
    block_height - prev_height - 1 AS skipped,
    (epoch_us(first_seen) - epoch_us(lag(first_seen) OVER by_height)) / 1e6 AS interval_seconds
FROM ({{first_sightings}})
WINDOW by_height AS (ORDER BY block_height)
