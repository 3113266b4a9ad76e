WITH forms AS (
    SELECT
        block_hash,
        CASE
            WHEN block_hash IS NULL OR block_hash IN ('', 'null') THEN 'missing'
            WHEN regexp_full_match(block_hash, '[0-9a-f]{64}') THEN 'valid'
            WHEN regexp_full_match(block_hash, ' *[0-9a-fA-F]{64} *') THEN 'repairable'
            ELSE 'invalid'
        END AS hash_form,
        CASE
            WHEN hash_form IN ('valid', 'repairable')
                THEN length(regexp_extract(block_hash, '^ *(0*)', 1))::INT
        END AS leading_zeros
    FROM tip_samples
)
SELECT
    hash_form, leading_zeros, count(*) AS samples, count(DISTINCT block_hash) AS hashes,
    max(length(block_hash))::INT AS max_length
FROM forms
GROUP BY ALL
