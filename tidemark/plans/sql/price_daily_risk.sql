WITH closes AS ({{slot_closes}}),
slots AS (
    SELECT
        own.*,
        ln(own.close_usd / earlier.close_usd) AS log_return,
        max(own.close_usd) OVER (ORDER BY own.slot_start) AS peak
    FROM closes AS own
    LEFT JOIN closes AS earlier ON earlier.slot_start = own.slot_start - INTERVAL 5 MINUTE
)
SELECT
    slot_start::DATE AS event_day,
    count(log_return) AS return_count,
    sqrt(sum(log_return * log_return)) AS realised_vol,
    last(peak ORDER BY slot_start) AS peak_usd,
    max((peak - close_usd) / peak) AS max_drawdown
FROM slots
GROUP BY ALL
