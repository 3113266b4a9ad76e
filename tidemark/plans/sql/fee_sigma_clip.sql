WITH RECURSIVE clipping (event_day, rounds, samples, fees) AS (
    SELECT event_time::DATE, 0, count(*), list(fastest_fee::HUGEINT)
    FROM fee_samples
    WHERE fastest_fee > 0
    GROUP BY 1
    UNION ALL
    SELECT event_day, rounds + 1, samples, inside
    FROM (
        SELECT
            *, [x FOR x IN fees IF (n * x - s) * (n * x - s) <= 9 * (n * squares - s * s)] AS inside
        FROM (
            SELECT
                *, len(fees) AS n, list_sum(fees) AS s, list_sum([x * x FOR x IN fees]) AS squares
            FROM clipping
        )
    )
    WHERE len(inside) < n
)
SELECT
    event_day, rounds, len(fees) AS kept, samples - kept AS removed,
    list_min(fees)::INT AS low_fee, list_max(fees)::INT AS high_fee,
    list_avg(fees) AS avg_fee, list_stddev_pop(fees) AS stddev_fee
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY event_day)
