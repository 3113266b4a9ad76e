WITH p AS (SELECT event_hour FROM price_samples),
t AS (SELECT event_hour FROM tip_samples),
f AS (SELECT event_hour FROM fee_samples),
members AS (
    SELECT 'all_feeds' AS set_name, * FROM (FROM p INTERSECT FROM t INTERSECT FROM f)
    UNION ALL SELECT 'only_price', * FROM (FROM p EXCEPT FROM t EXCEPT FROM f)
    UNION ALL SELECT 'only_blocktip', * FROM (FROM t EXCEPT FROM p EXCEPT FROM f)
    UNION ALL SELECT 'only_fees', * FROM (FROM f EXCEPT FROM p EXCEPT FROM t)
    UNION ALL SELECT 'price_matched', * FROM (FROM p INTERSECT ALL FROM f)
    UNION ALL SELECT 'price_unmatched', * FROM (FROM p EXCEPT ALL FROM f)
)
SELECT set_name, event_hour, count(*) AS copies FROM members GROUP BY ALL
