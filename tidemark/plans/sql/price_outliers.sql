WITH centred AS (
    SELECT
        event_hour, event_time, usd_price,
        median(usd_price::DOUBLE) OVER (PARTITION BY event_hour) AS median_usd
    FROM price_samples
    WHERE usd_price > 0
)
SELECT *, median(abs(usd_price - median_usd)) OVER (PARTITION BY event_hour) AS mad_usd
FROM centred
QUALIFY abs(usd_price - median_usd) > greatest(6 * mad_usd, median_usd / 100)
