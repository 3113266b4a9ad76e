WITH prices AS (
    SELECT
        event_hour, count(*) AS price_count, avg(usd_price) AS avg_usd,
        min(usd_price) AS low_usd, max(usd_price) AS high_usd
    FROM price_samples
    WHERE usd_price > 0
    GROUP BY event_hour
),
fees AS (
    SELECT
        event_hour, count(*) AS fee_count, avg(fastest_fee) AS avg_fastest_fee,
        max(fastest_fee) AS max_fastest_fee
    FROM fee_samples
    WHERE fastest_fee > 0
    GROUP BY event_hour
),
tips AS (
    SELECT event_hour, count(DISTINCT block_height) AS heights_seen, max(block_height) AS top_height
    FROM tip_samples
    WHERE block_height > 0
    GROUP BY event_hour
)
SELECT * FROM prices JOIN fees USING (event_hour) JOIN tips USING (event_hour)
