WITH archived AS (
    SELECT make_timestamp(timestamp_ms * 1000) AS event_time, trunc(max(bitcoin_usd))::INT AS usd
    FROM price_archive
    WHERE source = 'price'
        AND timestamp_ms >= 0 AND timestamp_ms < epoch_ms(TIMESTAMP '2148-01-01')
        AND bitcoin_usd >= 1 AND bitcoin_usd < 2147483648 AND NOT isnan(bitcoin_usd)
    GROUP BY timestamp_ms
)
SELECT
    coalesce(stored.source, 'price') AS source,
    event_time,
    coalesce(stored.event_hour, strftime(event_time, '%Y%m%d%H')::INT) AS event_hour,
    coalesce(usd, stored.usd_price) AS usd_price,
    CASE
        WHEN stored.source IS NULL THEN 'inserted'
        WHEN usd IS NULL OR usd = stored.usd_price THEN 'kept'
        ELSE 'updated'
    END AS outcome
FROM price_samples AS stored FULL JOIN archived USING (event_time)
