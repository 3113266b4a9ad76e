WITH fees AS (SELECT event_hour FROM fee_samples WHERE fastest_fee > 0),
split AS (
    SELECT *, true AS has_fees FROM price_samples SEMI JOIN fees USING (event_hour)
    UNION ALL
    SELECT *, false FROM price_samples ANTI JOIN fees USING (event_hour)
)
SELECT
    event_time::DATE AS event_day, has_fees, count(*) AS price_count,
    count(DISTINCT event_hour) AS hour_count
FROM split
GROUP BY ALL
