WITH waits AS (
    SELECT event_time, fastest_fee, unnest([1, 6, 24]) AS wait_hours
    FROM fee_samples
    WHERE fastest_fee > 0
),
savings AS (
    SELECT
        wait_hours,
        hour(event_time)::INT AS hour_of_day,
        fastest_fee - min(fastest_fee) OVER (
            PARTITION BY wait_hours ORDER BY event_time
            RANGE BETWEEN CURRENT ROW AND to_hours(wait_hours) FOLLOWING
        ) AS saving
    FROM waits
)
SELECT
    wait_hours, hour_of_day, count(*) AS samples, count(*) FILTER (saving > 0) AS improved,
    avg(saving) AS avg_saving, max(saving) AS max_saving
FROM savings
GROUP BY ALL
