-- The closing price of each five-minute slot.
SELECT
    time_bucket(INTERVAL 5 MINUTE, event_time) AS slot_start,
    last(usd_price ORDER BY event_time, usd_price) AS close_usd
FROM price_samples
WHERE usd_price > 0
GROUP BY ALL
