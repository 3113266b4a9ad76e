SELECT
    event_hour,
    count(DISTINCT block_height) AS heights,
    min(block_height) AS low_height,
    max(block_height) AS top_height,
    top_height - low_height + 1 - heights AS unseen_heights,
    count(*) AS samples
FROM tip_samples
WHERE block_height > 0
GROUP BY event_hour
HAVING heights >= 2
