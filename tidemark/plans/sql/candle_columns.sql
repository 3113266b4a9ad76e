-- The aggregates of a price candle.
first(usd_price ORDER BY event_time, usd_price) AS open_usd,
max(usd_price) AS high_usd,
min(usd_price) AS low_usd,
last(usd_price ORDER BY event_time, usd_price) AS close_usd,
count(*) AS samples
