SELECT
    event_hour,
    count(*) FILTER (feed = 'price') AS price_count,
    count(*) FILTER (feed = 'blocktip') AS blocktip_count,
    count(*) FILTER (feed = 'fees') AS fees_count,
    concat_ws(
        ',',
        CASE price_count WHEN 0 THEN 'price' END,
        CASE blocktip_count WHEN 0 THEN 'blocktip' END,
        CASE fees_count WHEN 0 THEN 'fees' END
    ) AS missing_feeds
FROM ({{stored_rows}})
GROUP BY event_hour
