-- Which parts make up a significant share of the value of one nation's stock?
WITH stock AS (
    SELECT ps_partkey, sum(ps_supplycost * ps_availqty) AS value
    FROM nation
    JOIN supplier ON s_nationkey = n_nationkey
    JOIN partsupp ON ps_suppkey = s_suppkey
    WHERE n_name = 'NATION_8'
    GROUP BY ps_partkey
)
SELECT ps_partkey, value
FROM stock
WHERE value * (SELECT count(*) FROM supplier) > (SELECT sum(value) FROM stock)
