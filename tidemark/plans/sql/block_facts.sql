WITH blocks AS ({{first_sightings}}),
newest AS (SELECT first_seen, max(block_height) AS block_height FROM blocks GROUP BY first_seen),
hashes AS (
    SELECT block_height, block_hash
    FROM tip_samples
    WHERE regexp_full_match(block_hash, '[0-9a-f]{64}')
    GROUP BY block_height, block_hash
    QUALIFY row_number() OVER (PARTITION BY block_height ORDER BY count(*) DESC, block_hash) = 1
),
prices AS (
    SELECT block_height, count(*) AS samples, avg(usd_price) AS avg_usd
    FROM price_samples ASOF JOIN newest ON event_time >= first_seen
    WHERE usd_price > 0
    GROUP BY block_height
),
fees AS (
    SELECT block_height, count(*) AS samples, avg(fastest_fee) AS avg_fastest_fee
    FROM fee_samples ASOF JOIN newest ON event_time >= first_seen
    WHERE fastest_fee > 0
    GROUP BY block_height
)
SELECT
    block_height, first_seen, block_hash,
    coalesce(prices.samples, 0) AS price_count, avg_usd,
    coalesce(fees.samples, 0) AS fee_count, avg_fastest_fee
FROM blocks
LEFT JOIN hashes USING (block_height)
LEFT JOIN prices USING (block_height)
LEFT JOIN fees USING (block_height)
