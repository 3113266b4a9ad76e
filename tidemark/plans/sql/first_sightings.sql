-- Each height with the time at which it was first seen.
SELECT block_height, min(event_time) AS first_seen, count(*) AS sightings
FROM tip_samples
WHERE block_height > 0
GROUP BY block_height
