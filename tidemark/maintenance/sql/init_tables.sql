WITH layouts (feed, table_name, own_columns) AS (
    VALUES
        ('price', 'mempool_price', ['usd_price int']),
        ('blocktip', 'mempool_blocktip', ['block_height bigint', 'block_hash string']),
        ('fees', 'mempool_fee', [
            'fastest_fee int', 'half_hour_fee int', 'hour_fee int', 'economy_fee int',
            'minimum_fee int'
        ])
),
listed AS (
    SELECT
        feed, table_name, ordinal::INT AS ordinal,
        split_part(entry, ' ', 1) AS column_name, split_part(entry, ' ', 2) AS data_type
    FROM layouts,
        unnest(['source string', 'event_time timestamp_ntz', 'event_hour int'] || own_columns)
            WITH ORDINALITY AS entries (entry, ordinal)
),
stored AS (SELECT feed, to_json(stored_row) AS cells FROM ({{stored_rows}}) AS stored_row)
SELECT
    table_name, column_name, ordinal, data_type, ordinal <= 3 AS is_required,
    count(cells) AS row_count,
    count(cells) - count(cells ->> column_name) AS null_count
FROM listed LEFT JOIN stored USING (feed)
GROUP BY ALL
