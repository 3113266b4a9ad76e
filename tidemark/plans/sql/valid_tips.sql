-- The tip samples with a real height and a well-formed hash.
SELECT * FROM tip_samples WHERE block_height > 0 AND regexp_full_match(block_hash, '[0-9a-f]{64}')
