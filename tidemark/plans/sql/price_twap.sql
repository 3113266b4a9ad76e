WITH holdings AS (
    SELECT
        event_time AS since,
        least(lead(event_time) OVER (ORDER BY event_time), event_time + INTERVAL 10 MINUTE) AS till,
        max(usd_price) AS usd
    FROM price_samples
    WHERE usd_price > 0
    GROUP BY event_time
),
in_hours AS (
    SELECT *, date_trunc('hour', since) + to_hours(unnest([0, 1])) AS hour_start FROM holdings
),
pieces AS (
    SELECT
        *,
        epoch_us(least(till, hour_start + INTERVAL 1 HOUR))
            - epoch_us(greatest(since, hour_start)) AS held
    FROM in_hours
)
SELECT hour_start, sum(held) / 1e6 AS covered_seconds, sum(held * usd) / sum(held) AS twap_usd
FROM pieces
WHERE held > 0
GROUP BY hour_start
