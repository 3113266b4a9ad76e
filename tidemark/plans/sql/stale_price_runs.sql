WITH breaks AS (
    SELECT
        *,
        (slot_start - INTERVAL 5 MINUTE, close_usd)
            IS DISTINCT FROM lag((slot_start, close_usd)) OVER (ORDER BY slot_start) AS is_first
    FROM ({{slot_closes}})
),
runs AS (
    SELECT *, max(slot_start) FILTER (is_first) OVER (ORDER BY slot_start) AS run_start FROM breaks
)
SELECT
    run_start, max(slot_start) + INTERVAL 5 MINUTE AS run_end, close_usd AS usd_price,
    count(*) AS slots
FROM runs
GROUP BY run_start, close_usd
HAVING count(*) >= 6
