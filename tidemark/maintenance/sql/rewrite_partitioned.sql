SELECT
    feed,
    event_time::DATE AS event_day,
    count(*) AS row_count,
    count(DISTINCT stored) AS distinct_rows,
    min(event_time) AS first_time,
    max(event_time) AS last_time
FROM ({{stored_rows}}) AS stored
GROUP BY ALL
