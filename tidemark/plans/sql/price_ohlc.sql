SELECT event_hour, {{candle_columns}} FROM price_samples WHERE usd_price > 0 GROUP BY event_hour
