SELECT
    event_hour,
    close_usd,
    lag(event_hour) OVER by_hour AS prev_hour,
    lag(close_usd) OVER by_hour AS prev_close_usd,
    lead(close_usd) OVER by_hour AS next_close_usd,
    (close_usd - prev_close_usd) / prev_close_usd AS simple_return,
    close_usd / first_value(close_usd) OVER by_hour AS growth
FROM ({{price_ohlc}})
WINDOW by_hour AS (ORDER BY event_hour)
