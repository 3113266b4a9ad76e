-- The columns of all three feed tables.
source, event_time, event_hour, usd_price, block_height, block_hash,
fastest_fee, half_hour_fee, hour_fee, economy_fee, minimum_fee
