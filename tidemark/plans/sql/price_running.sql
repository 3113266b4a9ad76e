SELECT
    event_time::DATE AS event_day,
    row_number() OVER in_day AS row_no,
    event_time,
    usd_price,
    max(usd_price) OVER (in_day ROWS UNBOUNDED PRECEDING) AS running_peak,
    avg(usd_price) OVER (in_day ROWS 11 PRECEDING) AS mean_12
FROM price_samples
WHERE usd_price > 0
WINDOW in_day AS (PARTITION BY event_time::DATE ORDER BY event_time, usd_price)
