WITH placed AS (
    SELECT
        fastest_fee,
        time_bucket(INTERVAL 10 MINUTE, event_time)
            - to_minutes(unnest([0, 10, 20, 30, 40, 50])) AS window_start
    FROM fee_samples
    WHERE fastest_fee > 0
)
SELECT
    window_start, count(*) AS samples, avg(fastest_fee) AS avg_fee,
    min(fastest_fee) AS min_fee, max(fastest_fee) AS max_fee
FROM placed
GROUP BY window_start
