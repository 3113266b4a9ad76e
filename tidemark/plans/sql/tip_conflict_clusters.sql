WITH RECURSIVE pairs AS (SELECT DISTINCT block_height, block_hash FROM ({{valid_tips}})),
reachable (origin, reached) AS (
    SELECT block_height, block_height FROM pairs
    UNION
    SELECT origin, other.block_height
    FROM reachable
    JOIN pairs AS own ON own.block_height = reached
    JOIN pairs AS other USING (block_hash)
)
SELECT
    origin AS block_height,
    min(reached) AS cluster_height,
    count(DISTINCT reached) AS cluster_heights,
    count(DISTINCT block_hash) AS cluster_hashes
FROM reachable JOIN pairs ON pairs.block_height = reached
GROUP BY origin
