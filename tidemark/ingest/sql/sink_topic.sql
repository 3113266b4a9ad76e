WITH payloads AS (
    SELECT
        feed,
        event_time,
        CASE feed
            WHEN 'price' THEN json_object('bitcoin', json_object('usd', usd_price))
            WHEN 'blocktip' THEN json_object('height', block_height, 'hash', block_hash)
            ELSE json_object(
                'fastestFee', fastest_fee, 'halfHourFee', half_hour_fee, 'hourFee', hour_fee,
                'economyFee', economy_fee, 'minimumFee', minimum_fee
            )
        END AS with_nulls
    FROM ({{stored_rows}})
)
SELECT
    feed AS msg_key,
    json_object(
        'source', feed,
        'timestamp', epoch_ms(time_bucket(INTERVAL 1 MILLISECOND, event_time)),
        'data', json_merge_patch('{}', with_nulls)::VARCHAR
    )::VARCHAR AS msg_value
FROM payloads
