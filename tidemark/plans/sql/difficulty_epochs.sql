WITH intervals AS (
    SELECT
        *,
        skipped + 1 AS heights,
        heights <= 2016 AND abs(interval_seconds) / heights <= 3 * 3600 AS is_plausible
    FROM ({{block_intervals}})
)
SELECT
    block_height // 2016 AS epoch,
    count(*) AS blocks_seen,
    count(*) FILTER (NOT is_plausible) AS implausible_intervals,
    sum(interval_seconds) FILTER (is_plausible)
        / sum(heights) FILTER (is_plausible) AS seconds_per_block,
    CASE WHEN seconds_per_block > 0 THEN 600 / seconds_per_block - 1 END AS implied_adjustment
FROM intervals
GROUP BY epoch
