SELECT
    grouping(feed, event_day, hour_of_day)::INT AS total_mask,
    feed, event_day, hour_of_day, count(*) AS row_count
FROM (
    SELECT feed, event_time::DATE AS event_day, hour(event_time)::INT AS hour_of_day
    FROM ({{stored_rows}})
)
GROUP BY CUBE (feed, event_day, hour_of_day)
HAVING count(*) > 0
