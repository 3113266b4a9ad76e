SELECT
    event_time,
    fastest_fee,
    count(*) OVER last_hour AS trailing_count,
    avg(fastest_fee) OVER last_hour AS trailing_avg_fee
FROM fee_samples
WHERE fastest_fee > 0
WINDOW last_hour AS (ORDER BY event_time RANGE INTERVAL 60 MINUTE PRECEDING)
