WITH {{topic_messages}},
sent AS (
    SELECT source, event_hour, row(source, {{typed_columns}}) AS content, count(*) AS m
    FROM routed
    GROUP BY ALL
),
stored AS (
    SELECT row(feed, {{typed_columns}}) AS content, count(*) AS s
    FROM ({{stored_rows}})
    GROUP BY ALL
)
SELECT
    source,
    event_hour,
    sum(m)::BIGINT AS messages,
    sum(least(m, coalesce(s, 0)))::BIGINT AS landed,
    sum(greatest(m - coalesce(s, 0), 0))::BIGINT AS missing,
    sum(greatest(coalesce(s, 0) - m, 0))::BIGINT AS surplus
FROM sent LEFT JOIN stored ON sent.content IS NOT DISTINCT FROM stored.content
GROUP BY ALL
