SELECT 'orc' AS table_format, {{typed_columns}}
FROM (
    FROM price_samples
    UNION ALL BY NAME FROM tip_samples
    UNION ALL BY NAME FROM fee_samples
    UNION ALL BY NAME FROM ({{stream_fanout}})
)
