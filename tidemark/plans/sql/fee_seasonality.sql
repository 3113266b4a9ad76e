WITH per_date AS (
    SELECT
        event_time::DATE AS event_day, hour(event_time)::INT AS hour_of_day,
        count(*) AS date_samples, sum(fastest_fee) AS total, avg(fastest_fee) AS mean
    FROM fee_samples
    WHERE fastest_fee > 0
    GROUP BY ALL
)
SELECT
    isodow(event_day)::INT AS iso_weekday, hour_of_day, sum(date_samples)::BIGINT AS samples,
    count(*) AS day_count, sum(total) / sum(date_samples) AS avg_fee, avg(mean) AS avg_daily_fee
FROM per_date
GROUP BY ALL
