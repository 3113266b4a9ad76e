WITH tested AS (
    SELECT
        event_time::DATE AS event_day, fastest_fee,
        unnest((SELECT list(band) FROM fee_band_ranges AS band), recursive := true)
    FROM fee_samples
    WHERE fastest_fee IS NOT NULL
)
SELECT
    event_day,
    band_id,
    band_name,
    count(*) FILTER (
        (low_fee IS NULL OR low_fee <= fastest_fee) AND (high_fee IS NULL OR fastest_fee < high_fee)
    ) AS samples,
    samples / count(*) AS day_share
FROM tested
GROUP BY event_day, band_id, band_name
