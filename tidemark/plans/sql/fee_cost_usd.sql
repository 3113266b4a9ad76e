WITH costs AS (
    SELECT
        event_time::DATE AS event_day,
        tier,
        round((fee::HUGEINT * 140 * usd_price)::DECIMAL(28, 0) * 0.00000001, 2) AS cost
    FROM ({{priced_fee_samples}})
    UNPIVOT (fee FOR tier IN (fastest_fee, half_hour_fee, hour_fee, economy_fee, minimum_fee))
    WHERE fee > 0 AND usd_price IS NOT NULL
)
SELECT
    event_day, tier, count(*) AS samples, min(cost)::DECIMAL(18, 2) AS min_cost_usd,
    max(cost)::DECIMAL(18, 2) AS max_cost_usd, avg(cost::DOUBLE) AS avg_cost_usd
FROM costs
GROUP BY ALL
