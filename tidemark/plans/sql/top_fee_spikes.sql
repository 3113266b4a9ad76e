SELECT
    (row_number() OVER (ORDER BY fastest_fee DESC, event_time))::INT AS place,
    event_time,
    fastest_fee,
    count(*) AS samples
FROM fee_samples
WHERE fastest_fee > 0
GROUP BY event_time, fastest_fee
QUALIFY place BETWEEN 21 AND 120
