SELECT
    feed,
    (row_number() OVER (
        PARTITION BY feed
        ORDER BY
            event_time DESC, source DESC, event_hour DESC, usd_price DESC NULLS LAST,
            block_height DESC NULLS LAST, block_hash DESC NULLS LAST, fastest_fee DESC NULLS LAST,
            half_hour_fee DESC NULLS LAST, hour_fee DESC NULLS LAST, economy_fee DESC NULLS LAST,
            minimum_fee DESC NULLS LAST
    ))::INT AS place,
    {{typed_columns}}
FROM (SELECT DISTINCT * FROM ({{stored_rows}}))
QUALIFY place <= 10
