WITH {{topic_messages}},
audited (source, name, bits) AS (
    VALUES
        ('price', '/timestamp', 64), ('price', 'bitcoin.usd', 32),
        ('blocktip', '/timestamp', 64), ('blocktip', 'height', 64),
        ('fees', '/timestamp', 64), ('fees', 'fastestFee', 32), ('fees', 'halfHourFee', 32),
        ('fees', 'hourFee', 32), ('fees', 'economyFee', 32), ('fees', 'minimumFee', 32)
)
SELECT
    source,
    ltrim(name, '/') AS field_name,
    CASE
        WHEN type IS NULL THEN 'absent'
        WHEN type = 'NULL' THEN 'json_null'
        WHEN digits IS NULL THEN 'not_numeric'
        WHEN TRY_CAST(whole AS BIGINT) IS NULL OR (bits = 32 AND TRY_CAST(whole AS INT) IS NULL)
            THEN 'out_of_range'
        WHEN digits::DECIMAL(38, 18) <> whole::BIGINT THEN 'cut'
        WHEN type = 'VARCHAR' THEN 'from_string'
        ELSE 'clean'
    END AS finding,
    count(*) AS messages
FROM routed JOIN audited USING (source) LEFT JOIN readings USING (record_id, name)
GROUP BY ALL
