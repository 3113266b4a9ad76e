SELECT event_time, event_hour, tier, fee
FROM fee_samples
UNPIVOT (fee FOR tier IN (fastest_fee, half_hour_fee, hour_fee, economy_fee, minimum_fee))
