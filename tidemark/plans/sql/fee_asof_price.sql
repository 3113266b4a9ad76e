SELECT event_time, fastest_fee, price_time, usd_price FROM ({{priced_fee_samples}})
