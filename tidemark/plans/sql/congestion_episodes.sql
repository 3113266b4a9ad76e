WITH congested AS (
    SELECT
        time_bucket(INTERVAL 5 MINUTE, event_time) AS slot_start,
        count(*) AS slot_samples, sum(fastest_fee) AS total, max(fastest_fee) AS peak
    FROM fee_samples
    WHERE fastest_fee > 0
    GROUP BY ALL
    HAVING avg(fastest_fee) >= 50
),
labelled AS (
    SELECT *, slot_start - to_minutes(5 * row_number() OVER (ORDER BY slot_start)) AS label
    FROM congested
),
episodes AS (
    SELECT
        min(slot_start) AS episode_start, max(slot_start) + INTERVAL 5 MINUTE AS episode_end,
        sum(slot_samples)::BIGINT AS samples, sum(total) / sum(slot_samples) AS avg_fee,
        max(peak) AS peak_fee
    FROM labelled
    GROUP BY label
    HAVING count(*) >= 3
)
SELECT episodes.*, count(DISTINCT block_height) AS heights_seen
FROM episodes
LEFT JOIN (SELECT * FROM tip_samples WHERE block_height > 0)
    ON event_time >= episode_start AND event_time < episode_end
GROUP BY ALL
