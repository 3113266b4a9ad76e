WITH fees AS (
    SELECT *, CASE WHEN fastest_fee > 0 THEN fastest_fee END AS fee FROM fee_samples
)
SELECT
    'hour' AS grain, event_hour, NULL::TIMESTAMP AS event_time, count(*) AS samples,
    count(fee) AS fee_count, sum(fee)::BIGINT AS fee_sum, max(fee) AS fee_max
FROM fees
WHERE fees.event_time < TIMESTAMP '2024-03-09'
GROUP BY event_hour
UNION ALL
SELECT 'raw', event_hour, event_time, 1, (fee IS NOT NULL)::BIGINT, fee, fee
FROM fees
WHERE event_time >= TIMESTAMP '2024-03-09'
