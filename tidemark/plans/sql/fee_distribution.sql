SELECT
    event_time::DATE AS event_day,
    count(*) AS samples,
    quantile_cont(fastest_fee, 0.5) AS p50_fee,
    quantile_cont(fastest_fee, 0.9) AS p90_fee,
    quantile_cont(fastest_fee, 0.99) AS p99_fee,
    avg(fastest_fee) AS avg_fee,
    stddev_samp(fastest_fee) AS stddev_fee,
    nullif(corr(fastest_fee, economy_fee) FILTER (economy_fee > 0), 'NaN'::DOUBLE) AS corr_economy
FROM fee_samples
WHERE fastest_fee > 0
GROUP BY ALL
