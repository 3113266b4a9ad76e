WITH {{topic_messages}},
prices AS (
    SELECT event_time, event_hour, usd_price FROM price_samples
    UNION ALL
    SELECT event_time, event_hour, usd_price FROM routed
)
SELECT event_hour, {{candle_columns}} FROM prices WHERE usd_price > 0 GROUP BY event_hour
