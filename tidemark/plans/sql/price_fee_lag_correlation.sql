WITH swings AS (
    SELECT
        date_trunc('hour', event_time) AS swing_hour,
        (max(usd_price) - min(usd_price)) / avg(usd_price) AS swing
    FROM price_samples
    WHERE usd_price > 0
    GROUP BY ALL
),
fees AS (
    SELECT date_trunc('hour', event_time) AS fee_hour, avg(fastest_fee) AS fee
    FROM fee_samples
    WHERE fastest_fee > 0
    GROUP BY ALL
),
paired AS (
    SELECT date_diff('hour', swing_hour, fee_hour) AS lag_hours, swing, fee
    FROM swings
    JOIN fees ON fee_hour BETWEEN swing_hour - INTERVAL 24 HOUR AND swing_hour + INTERVAL 24 HOUR
)
SELECT
    lag_hours::INT AS lag_hours, count(fee) AS pairs,
    nullif(corr(swing, fee), 'NaN'::DOUBLE) AS correlation
FROM range(-24, 25) AS lags (lag_hours) LEFT JOIN paired USING (lag_hours)
GROUP BY ALL
