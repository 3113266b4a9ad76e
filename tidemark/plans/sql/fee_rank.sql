SELECT
    event_time::DATE AS event_day,
    row_number() OVER by_fee_and_time AS row_no,
    event_time,
    fastest_fee,
    (ntile(4) OVER by_fee_and_time)::INT AS quartile,
    rank() OVER by_fee AS fee_rank,
    dense_rank() OVER by_fee AS fee_dense_rank,
    percent_rank() OVER by_fee AS pct_rank,
    cume_dist() OVER by_fee AS cum_share
FROM fee_samples
WHERE fastest_fee > 0
WINDOW
    by_fee AS (PARTITION BY event_time::DATE ORDER BY fastest_fee DESC),
    by_fee_and_time AS (PARTITION BY event_time::DATE ORDER BY fastest_fee DESC, event_time)
