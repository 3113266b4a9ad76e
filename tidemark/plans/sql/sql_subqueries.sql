WITH hours AS (
    SELECT
        event_hour,
        avg(usd_price) AS avg_usd,
        (SELECT avg(usd_price) FROM price_samples WHERE usd_price > 0) AS overall_avg_usd
    FROM price_samples
    WHERE usd_price > 0
    GROUP BY event_hour
)
SELECT
    *,
    (SELECT max(fastest_fee) FROM fee_samples WHERE event_hour = hours.event_hour)
        AS max_fastest_fee
FROM hours
WHERE avg_usd > overall_avg_usd
    AND event_hour IN (SELECT event_hour FROM tip_samples)
    AND EXISTS (SELECT 1 FROM fee_samples WHERE event_hour = hours.event_hour AND fastest_fee >= 40)
