SELECT
    block_height,
    first_seen,
    count(*) FILTER (event_time < first_seen) AS before_count,
    avg(fastest_fee) FILTER (event_time < first_seen) AS before_avg_fee,
    count(*) FILTER (event_time >= first_seen) AS after_count,
    avg(fastest_fee) FILTER (event_time >= first_seen) AS after_avg_fee
FROM ({{first_sightings}})
LEFT JOIN (SELECT * FROM fee_samples WHERE fastest_fee > 0)
    ON event_time BETWEEN first_seen - INTERVAL 10 MINUTE AND first_seen + INTERVAL 10 MINUTE
GROUP BY ALL
