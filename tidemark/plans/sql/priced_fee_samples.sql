-- Every fee sample with the latest price of the ten minutes before it.
SELECT
    fees.*,
    CASE WHEN quoted >= event_time - INTERVAL 10 MINUTE THEN quoted END AS price_time,
    CASE WHEN price_time IS NOT NULL THEN usd END AS usd_price
FROM fee_samples AS fees
ASOF LEFT JOIN (
    SELECT event_time AS quoted, max(usd_price) AS usd
    FROM price_samples
    WHERE usd_price > 0
    GROUP BY event_time
) ON event_time >= quoted
